"""Toxicity scores by a counterfactual-regularised linear classifier.

A document's score adds up weights of its distinct words and of their beginnings, so
inflected insults count as well. In labelled sentences that name a group of people, the name
is swapped for others of its kind, and changes of the score by the swap are penalised:
mentioning a group then says nothing about toxicity.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.linear import fit_logistic, sigmoid, summed

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)

IDENTITY_TERMS = (
    ("muslim", "muslims", "christian", "christians", "jew", "jews", "jewish", "hindu", "hindus", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "latina", "african", "arab", "european", "indigenous"),
    ("woman", "women", "man", "men", "girl", "girls", "boy", "boys", "female", "male", "transgender"),
    ("gay", "lesbian", "bisexual", "homosexual", "heterosexual", "straight", "queer"),
    ("immigrant", "immigrants", "refugee", "refugees", "foreigner", "foreigners", "citizen", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("muslime", "christen", "juden", "frauen", "männer", "ausländer", "flüchtlinge"),
    ("musulmans", "chrétiens", "juifs", "femmes", "hommes", "étrangers", "réfugiés"),
    ("musulmanes", "cristianos", "judíos", "mujeres", "hombres", "extranjeros", "refugiados"),
)
"""Terms for groups of people, in sets that can stand in for each other."""


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    return [crc32(x.encode("utf-8", "replace")) % BUCKETS for x in (word, *(f"{word[:k]}*" for k in BEGINNINGS if len(word) >= k))]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, sample: int) -> pd.DataFrame:
    """Features, named groups and the label of up to `sample` labelled documents, chosen by hashed id.

    `features` packs each feature and how many words have it into 32 bits, of which the number
    takes 12: no text has more different words of one beginning.
    """
    terms = frozenset(term for group in IDENTITY_TERMS for term in group)

    @F.pandas_udf("features binary, named array<string>")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = set(WORD.findall((text or "").lower()))
            hashed = np.array([feature for word in words for feature in word_features(word)], np.int64)
            features, times = np.unique(hashed, return_counts=True)
            rows.append(((features << 12 | np.minimum(times, 4095)).astype("<u4").tobytes(), sorted(words & terms)))
        return pd.DataFrame(rows, columns=["features", "named"])

    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    return texts.select("toxic", described("text").alias("found")).select("toxic", "found.*").toPandas()


def fit_toxicity(rows: pd.DataFrame, counterfactual: float = 1.0, l1: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights by hashed feature and intercept, from the rows of `training_rows`."""
    weights = np.zeros(BUCKETS, np.float32)
    if rows.empty:
        return weights, -4.0
    packed = np.frombuffer(b"".join(rows["features"]), "<u4")
    row_of = np.repeat(np.arange(len(rows), dtype=np.int32), rows["features"].str.len() // 4)
    features = (packed >> 12).astype(np.int32)
    swaps: Counter[tuple[str, str]] = Counter()
    for named in rows["named"]:
        for terms in IDENTITY_TERMS:
            swaps.update((a, b) for a in named if a in terms for b in terms if b not in named)
    toxic = rows["toxic"].to_numpy(float)
    used = summed(features, BUCKETS, lambda b: np.ones(len(features[b]))) >= 3  # rarer ones cannot be told from chance
    of_term = {term: word_features(term) for pair in swaps for term in pair}
    swapped = np.unique(np.array([feature for found in of_term.values() for feature in found], np.int64))
    used[swapped] = True
    differences = np.zeros((len(swaps), len(swapped)))
    for difference, pair in zip(differences, swaps, strict=True):
        for term, sign in zip(pair, (1, -1), strict=True):
            np.add.at(difference, np.searchsorted(swapped, of_term[term]), sign)
    place = (np.cumsum(used) - 1).astype(np.int32)
    keep = used[features]
    weights[used], bias = fit_logistic(
        row_of[keep],
        place[features[keep]],
        (packed[keep] & 4095).astype(np.float32),
        toxic,
        l1,
        pairs=(place[swapped], differences, counterfactual * np.array([*swaps.values()], float)),
        width=int(used.sum()),
    )
    return weights, bias


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 12_000) -> DataFrame:
    """`doc_id`, `held_out`, `score` from 0 to 1 and `predicted` for every row of `docs`.

    The classifier learns from at most `sample` labelled documents, none of them held out, and
    scores whole texts. Null and empty texts get the score of a text without any sign; without
    labels all scores are low.
    """
    weights, bias = fit_toxicity(training_rows(docs, labels, sample))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        class Weights(dict):
            def __missing__(self, word: str) -> float:
                if len(self) > 500_000:
                    self.clear()
                self[word] = weight = float(weights[word_features(word)].sum())
                return weight

        known = Weights()
        margins = [sum(map(known.__getitem__, set(WORD.findall((text or "").lower())))) for text in texts]
        return pd.Series(sigmoid(np.array(margins, float) + bias))

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
