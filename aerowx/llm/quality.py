"""Document quality from weak labels.

Several rules of thumb vote for or against a text or abstain. Expectation-maximisation
estimates how reliable each is from how all documents' votes agree, which gives every pattern
of votes a probability of good text. A linear scorer over hashed word shapes learns these
probabilities and judges all documents, those without clear votes too.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.latent import combine_votes
from aerowx.llm.linear import fit_logistic, sigmoid

BUCKETS = 1 << 16
SCALE = 20.0
"""Weight of a feature that makes up a whole text."""

MARKS = re.compile(r"([^\w\s])\1+|[|*#$%&@^~<>{}\\=+]")
WORD = re.compile(r"\w+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")

#: For each rule: the measure above which it votes against a text, and up to which it votes for it.
LIMITS = {
    "signs": (0.25, 0.08),  # share of characters that are neither letters, digits nor white space
    "capitals": (0.4, 0.15),  # share of letters that are capitals
    "repeated_words": (0.2, 0.03),  # share of words equal to the one before
    "odd_marks": (0.15, 0.03),  # doubled or technical marks for each word
    "bare_marks": (0.2, 0.05),  # share of words without a letter or digit
    "few_distinct": (0.7, 0.45),  # share of repeats among the words of a stretch of 100
    "unfinished": (0.9, 0.6),  # 1 less sentence ends for every 40 words
}


RULE_RATES = (0.3, 0.97)
"""First guess of how often a rule is right on junk, of which it knows one kind, and on good text."""


def measures(text: str) -> list[float]:
    """What the rules look at, in the order of `LIMITS`; empty for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return []
    letters = sum(map(len, WORD.findall(text)))
    capitals = sum(map(len, CAPITALS.findall(text)))
    chars = sum(map(len, words))
    stretches = [words[i : i + 100] for i in range(0, n, 100)]
    ends = sum(word[-1] in ".?!" for word in words)
    return [
        1 - letters / chars,
        capitals / max(1, letters),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(MARKS.findall(text)) / n,
        sum(not any(map(str.isalnum, word)) for word in words if len(word) < 4) / n,
        1 - sum(len(set(part)) for part in stretches) / n,
        1 - min(1, 40 * ends / n) if n >= 40 else 0.75,
    ]


def votes(text: str | None) -> list[int]:
    """Each rule's vote: 1 for good text, 0 against it, -1 for neither."""
    found = measures(text or "")
    if not found:
        return [0] * len(LIMITS)
    return [0 if x > bad else 1 if x <= good else -1 for x, (bad, good) in zip(found, LIMITS.values(), strict=True)]


def shape(word: str) -> str:
    """A word's kinds of characters in order, with runs written once."""
    kinds = "".join("x" if c.islower() else "X" if c.isupper() else "0" if c.isdigit() else c for c in word)
    return re.sub(r"(.)\1+", r"\1", kinds)


def text_features(text: str | None, known: dict[str, str]) -> dict[int, float]:
    """Hashed shapes of words and pairs of neighbours, with their shares of the text."""
    words = (text or "").split()
    if not words:
        return {}
    if len(known) > 300_000:
        known.clear()
    shapes = [known.get(word) or known.setdefault(word, shape(word)) for word in words]
    found = Counter(zip(["", *shapes], shapes, strict=False))
    found.update(shapes)
    found["repeated"] = sum(a == b for a, b in zip(words, words[1:], strict=False))
    out: dict[int, float] = {}
    for feature, n in found.items():
        at = crc32(repr(feature).encode("utf-8", "replace")) % BUCKETS
        out[at] = out.get(at, 0.0) + SCALE * n / len(words)
    return out


def quality_score(docs: DataFrame, sample: int = 8_000) -> Column:
    """A column that scores `text` from 0 (junk) to 1 (good), learnt from all of `docs`.

    Votes are counted over all documents. The scorer learns from at most `sample` of them,
    chosen by hashed id; rows without an id are scored, but not learnt from, and of rows with
    one id a single one is. Texts without words score 0.
    """

    @F.pandas_udf("array<int>")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(text) for text in texts], dtype="object")

    patterns = docs.select(voted("text").alias("votes")).groupBy("votes").count().toPandas()
    if len(patterns):
        belief = combine_votes(np.array(patterns["votes"].tolist()), patterns["count"].to_numpy(float), 0.85, RULE_RATES)
        believed = {tuple(p): float(b) for p, b in zip(patterns["votes"], belief, strict=True)}
    else:
        believed = {}
    ids = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")

    @F.pandas_udf("at array<int>, share array<double>, target double")
    def example(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, str] = {}
        found = [text_features(text, known) for text in texts]
        return pd.DataFrame(
            {
                "at": [[*f] for f in found],
                "share": [[*f.values()] for f in found],
                "target": [believed.get(tuple(votes(text)), 0.5) for text in texts],
            }
        )

    rows = chosen.select(example("text").alias("x")).select("x.*").toPandas()
    sizes = rows["at"].map(len).to_numpy(int)
    weights, bias = fit_logistic(
        np.repeat(np.arange(len(rows)), sizes),
        np.array([f for at in rows["at"] for f in at], np.int64),
        np.array([v for share in rows["share"] for v in share], float),
        rows["target"].to_numpy(float),
        l1=0.1,
    )
    weights = np.r_[weights, np.zeros(BUCKETS - len(weights))].astype(np.float32)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, str] = {}
        out = []
        for text in texts:
            found = text_features(text, known)
            out.append(float(weights[[*found]] @ np.array([*found.values()])) + bias if found else -30.0)
        return pd.Series(sigmoid(np.array(out, float)))

    return score("text")


def score_quality(docs: DataFrame, threshold: float = 0.5, sample: int = 8_000) -> DataFrame:
    """`doc_id`, `score` and `keep` (1 from `threshold` on) for every row of `docs`."""
    scored = docs.select("doc_id", quality_score(docs, sample).alias("score"))
    return scored.withColumn("keep", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, threshold: float = 0.5, sample: int = 8_000) -> DataFrame:
    """`docs` without those that the scorer rejects."""
    return docs.where(quality_score(docs, sample) >= threshold)
