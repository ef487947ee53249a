"""Personal data in texts, from weak supervision.

Patterns propose spans. Four labellers vote on each: its written form, a gazetteer of codes,
its check digits or ranges, and the words before it. Expectation-maximisation over all
documents estimates how far each can be trusted, and a span classifier learnt from the result
decides on what the plain patterns leave open.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.latent import combine_votes
from aerowx.llm.linear import fit_logistic, sigmoid

KINDS = ("email", "ip", "card", "phone")
"""Kinds that a pattern and its check settle."""

EXTRA_KINDS = ("social_security", "iban", "local_phone")
"""Kinds that are left to the classifier."""

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SOCIAL_SECURITY = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[\x20-][0-9]{3}[\x20-][0-9]{4}(?![\w-])")

DOMAIN_ENDS = frozenset("com org net edu gov io info biz de fr es it uk eu us ch at nl be pl ca au jp cn br in".split())
CALLING_CODES = tuple("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 60 61 62 63 64 65 66 81 82 84 86 90 91 92 98 351 352 353 358 420".split())
CARD_STARTS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
IBAN_COUNTRIES = frozenset("AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MT NL NO PL PT RO SE SI SK".split())

CUES = re.compile(
    r"mail|contact|write to|phone|call|tel\b|mobile|fax|telefon|teléfono|téléphone|card|visa|karte|carte|tarjeta"
    r"|ssn|social security|iban|account|konto|compte|cuenta|\bip\b|address|host",
    re.I,
)
COUNTER_CUES = re.compile(r"order|invoice|version|isbn|issn|page|item|part|serial|build|chapter|figure|table", re.I)
CONTEXT = 30
"""Characters before a span that are searched for cues."""


def digits_of(span: str) -> str:
    """The ASCII digits of a span."""
    return re.sub("[^0-9]", "", span)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn rule."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from each at sign outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def valid(kind: str, span: str) -> bool:
    """The check of a kind: ranges, lengths and check digits."""
    digits = digits_of(span)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in span.split(".")))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "social_security":
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"
    if kind == "iban":
        code = span.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    return kind == "email" or len(digits) in (9, 10, 11)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of everything a pattern finds, without overlap within a kind."""
    for start, end in emails(text):
        yield "email", start, end
    for kind, pattern in (
        ("ip", IP), ("card", CARD), ("phone", PHONE),
        ("social_security", SOCIAL_SECURITY), ("iban", IBAN), ("local_phone", LOCAL_PHONE),
    ):
        for found in pattern.finditer(text):
            yield kind, found.start(), found.end()


def span_votes(kind: str, span: str, before: str) -> tuple[int, int, int, int]:
    """Votes on a span by its form, the gazetteer, its check and its context: 1, 0 or -1 for none."""
    digits = digits_of(span)
    form = {
        "email": span[:1].isalnum() and ".." not in span,
        "ip": all(part == "0" or part[0] != "0" for part in span.split(".")),
        "card": len(digits) in (15, 16) and bool(re.fullmatch(r"[0-9]+|[0-9]{4}([ -])(?:[0-9]{4}\1)+[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}", span)),
        "phone": span.count("(") == span.count(")") <= 1,
    }.get(kind, True)
    listed = {
        "email": lambda: span.rpartition(".")[2].lower() in DOMAIN_ENDS,
        "ip": lambda: not span.startswith(("0.", "127.", "255.")),
        "card": lambda: digits.startswith(CARD_STARTS),
        "phone": lambda: digits.startswith(CALLING_CODES),
        "iban": lambda: span[:2] in IBAN_COUNTRIES,
    }.get(kind)
    context = 0 if COUNTER_CUES.search(before) else 1 if CUES.search(before) else -1
    return int(form), int(listed()) if listed else -1, int(valid(kind, span)), context


def candidates(text: str) -> Iterator[tuple[str, int, int, tuple[int, ...]]]:
    """Proposals with enough digits or a sign to be personal data, and the votes on them."""
    for kind, start, end in proposals(text):
        if kind != "card" or end - start >= 13:
            yield kind, start, end, span_votes(kind, text[start:end], text[max(0, start - CONTEXT) : start])


def span_features(kind: str, votes: tuple[int, ...]) -> list[int]:
    """Positions of a span's features: its kind, and each vote by itself."""
    return [(*KINDS, *EXTRA_KINDS).index(kind), *(len(KINDS + EXTRA_KINDS) + 3 * i + vote + 1 for i, vote in enumerate(votes))]


def fit_span_classifier(docs: DataFrame) -> Callable[[str, tuple[int, ...]], float]:
    """Learns from the votes on all spans in `docs` how likely a span is personal data.

    Only the counts of kinds and votes, a few hundred numbers at most, reach Spark's driver.
    """

    @F.pandas_udf("array<string>")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([[f"{kind} {' '.join(map(str, v))}" for kind, _, _, v in candidates(text or "")] for text in texts], dtype="object")

    patterns = docs.select(F.explode(voted("text")).alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    rows = [(kind, tuple(map(int, votes))) for kind, *votes in (row["pattern"].split() for row in patterns)]
    counts = np.array([row["count"] for row in patterns], float)
    belief = combine_votes(np.array([votes for _, votes in rows]).reshape(-1, 4), counts, prior=0.5)
    features = np.array([span_features(*row) for row in rows], np.int64).reshape(-1, 5)
    # Each pattern of votes weighs as much as the logarithm of its count, so rare kinds are learnt too.
    repeats = np.ceil(np.log2(counts + 1)).astype(int)
    at = np.repeat(np.arange(len(rows)), repeats)
    weights, bias = fit_logistic(
        np.repeat(np.arange(len(at)), 5), features[at].ravel(), np.ones(5 * len(at)), belief[at], l1=0.01
    )
    weights = np.r_[weights, np.zeros(3 * 4 + len(KINDS + EXTRA_KINDS))]
    return lambda kind, votes: float(sigmoid(weights[span_features(kind, votes)].sum() + bias))


def find_spans(text: str, likely: Callable[[str, tuple[int, ...]], float], threshold: float = 0.5) -> tuple[list, list]:
    """Personal data in one text: spans that patterns and checks settle, and spans the classifier adds.

    Spans are kind, start and end in code points. Added ones do not overlap others.
    """
    base, more = [], []
    for kind, start, end, votes in candidates(text):
        if kind in KINDS and votes[2]:
            base.append((kind, start, end))
        elif kind in EXTRA_KINDS and votes[2] and likely(kind, votes) >= threshold:
            more.append((kind, start, end))
    added: list[tuple[str, int, int]] = []
    for span in more:
        if all(span[2] <= start or end <= span[1] for _, start, end in base + added):
            added.append(span)
    return base, added


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each settled kind, a digest of their places, and all spans, for every row of `docs`.

    Null texts count as empty. Spans are `kind:start:end` by kind, then start.
    """
    likely = fit_span_classifier(docs)
    fields = ", ".join(f"n_{kind} long" for kind in KINDS)

    @F.pandas_udf(f"{fields}, base string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, added = find_spans(text or "", likely)
            kinds = [kind for kind, _, _ in base]
            written = ["%s:%d:%d" % span for span in base]
            rows.append((*map(kinds.count, KINDS), ",".join(written), ",".join(written + ["%s:%d:%d" % span for span in added])))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base", "spans"])

    found = docs.select("doc_id", report("text").alias("found"))
    return found.select(
        "doc_id", *(f"found.n_{kind}" for kind in KINDS), F.sha2("found.base", 256).alias("base_sha256"), "found.spans"
    )


def redacted(docs: DataFrame) -> Column:
    """A column of `text` with each span of personal data replaced by its kind in angle brackets."""
    likely = fit_span_classifier(docs)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                base, added = find_spans(text, likely)
                parts, at = [], 0
                for start, end, kind in sorted((start, end, kind) for kind, start, end in base + added):
                    if end > at:
                        parts += [text[at:start], f"<{kind.upper()}>"] if start >= at else []
                        at = end
                text = "".join(parts) + text[at:]
            out.append(text)
        return pd.Series(out, dtype="object")

    return redact("text")
