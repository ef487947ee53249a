"""Document fingerprints by winnowing.

Every run of a few words is hashed. From each window of neighbouring hashes the smallest is
chosen, the rightmost one of equals, and kept with its position. Two texts that share a run of
`WINDOW` + `GRAM` - 1 words are then sure to share a chosen hash. Characters of scripts without
spaces count as words, and so do those of very long strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.tables import stored

GRAM = 3
"""Words in a hashed run."""

WINDOW = 4
"""Neighbouring hashes of which one is chosen."""

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
"""Scripts that set no spaces between words."""

WORD = rf"(?<![^\s{UNSPACED}])[^\s{UNSPACED}]{{1,100}}+(?![^\s{UNSPACED}])|\S"
"""A word of up to 100 characters, or else a single character."""

AFTER = (1 << 32) - 1
"""A hash and its position make up one number that sorts by hash, then from the right."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def gram_hashes(words: Column) -> Column:
    """Hashes of all runs of `GRAM` words with their positions; a shorter text is one run."""
    n = F.size(words)
    starts = F.slice(words, F.lit(1), F.greatest(n - GRAM + 1, F.least(n, F.lit(1))))

    def gram(first: Column, at: Column) -> Column:
        run = F.hash(first, *(F.get(words, at + k) for k in range(1, GRAM)))
        return F.shiftleft(run.cast("long"), 32).bitwiseOR(F.lit(AFTER) - at)

    return F.transform(starts, gram)


def smallest_of_windows(grams: Column) -> Column:
    """The smallest of each `WINDOW` neighbours, each kept once."""
    n = F.size(grams)
    windows = F.slice(grams, F.lit(1), F.greatest(n - WINDOW + 1, F.least(n, F.lit(1))))
    return F.array_distinct(
        F.transform(windows, lambda first, at: F.least(first, *(F.get(grams, at + k) for k in range(1, WINDOW))))
    )


def fingerprint(text: str) -> Column:
    """The hashes that winnowing keeps of a text column, with their positions."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    return let(words, lambda w: let(gram_hashes(w), smallest_of_windows))


def written(picks: str) -> Column:
    """A fingerprint as text: each hash in hex with its position."""
    return F.array_join(
        F.transform(
            picks,
            lambda p: F.concat_ws(":", F.hex(F.shiftrightunsigned(p, 32)), F.lit(AFTER) - p.bitwiseAND(AFTER)),
        ),
        " ",
    )


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two fingerprints as a share of all; two empty ones are alike."""
    left, right = (F.array_distinct(F.transform(x, lambda p: F.shiftright(p, 32).cast("int"))) for x in (a, b))
    return let(
        F.array(F.size(left), F.size(right), F.size(F.array_intersect(left, right))),
        lambda n: F.when(n[0] + n[1] == 0, 1.0).otherwise(n[2] / (n[0] + n[1] - n[2])),
    )


def with_next(docs: DataFrame, columns: dict[str, Column], rows: int = 4_000) -> DataFrame:
    """Adds `columns` to every row, and a struct `next` with those of the one after it.

    The order is by descending `doc_id`; after the last row comes the first. Rows are dealt to ranges of about `rows` ids, each with
    a copy of the row that follows its last one, so no task sorts more than a range. Equal ids
    are ordered by text; rows without an id come last.
    """
    lowest = -(1 << 63)
    keyed = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)))
    cuts = sorted({int(x) for x in keyed.where("doc_id is not null").approxQuantile("key", [i / 64 for i in range(65)], 0.005)})
    parts = max(1, docs.select("doc_id").count() // (64 * rows))
    edges = F.array(*map(F.lit, cuts or [0]))
    segment = F.greatest(F.size(F.filter(edges, lambda cut: cut <= F.col("key"))), F.lit(1))
    low, high = (F.get(edges, F.least(segment + k, F.lit(max(0, len(cuts) - 1)))).cast("double") for k in (-1, 0))
    within = F.floor((F.col("key").cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * parts)
    within = F.greatest(F.lit(0), F.least(within, F.lit(parts - 1)))
    keyed = keyed.withColumn("range", F.when(F.col("key") == lowest, -1).otherwise(segment * parts + within))
    firsts = keyed.groupBy("range").agg(F.max("key").alias("key"))
    every = Window.orderBy("range")
    top = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = stored(firsts.select("key", F.coalesce(F.lead("range").over(every), F.min("range").over(top)).alias("range")))
    both = keyed.withColumn("copy", F.lit(False)).unionByName(
        keyed.drop("range").join(follows, "key").withColumn("copy", F.lit(True))
    )
    # Rows are dealt to ranges before columns are added, so only the texts are moved.
    both = both.repartition("range").withColumns(columns)
    order = Window.partitionBy("range").orderBy("copy", F.desc("key"), "text")
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not copy").drop("key", "range", "copy")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of all `docs` and of their texts with the second half replaced.

    The last half of a text, rounded down, gives way to as many characters from the start of
    the next document by descending `doc_id`. Returns `doc_id`, `n_chars`, `edited_sha256`,
    `fingerprint`, `edited_fingerprint`, and the likeness of a document's fingerprint to those
    of its edited text and of the next document. Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, {"text": F.col("text"), "picks": fingerprint("text")})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next.text", F.lit(1), half))
    paired = paired.select(
        "doc_id", n.cast("long").alias("n_chars"), "picks", F.col("next.picks").alias("next_picks"), edited.alias("edited")
    )
    return paired.withColumn("edited_picks", fingerprint("edited")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("picks").alias("fingerprint"),
        written("edited_picks").alias("edited_fingerprint"),
        likeness("picks", "edited_picks").alias("near_edited"),
        likeness("picks", "next_picks").alias("near_next"),
    )
