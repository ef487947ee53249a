"""Copies of whole texts, found against immutable snapshots of what came before.

Documents arrive in batches by ascending id. Each batch groups its own copies by digest. What is
left is screened by a binary fuse filter for every bucket of every earlier snapshot; digests
that pass are joined to the exact bucket, and all others are new and become the next snapshot.
Texts are moved only for rows that have a copy: their bytes are compared before a row may go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.hashing import fuse_filter, may_hold
from aerowx.llm.tables import stored

BUCKET = 50_000
"""Digests of all batches that share a bucket, on average."""

HOT = 100_000
"""Copies from which a group is joined by sending it to all tasks; there are fewer such groups than rows / `HOT`."""


def normalised(text: str) -> Column:
    """A text column with every run of ASCII white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def filter_keys(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest as a number."""
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<u8")


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    """A binary fuse filter over the digests of each bucket."""

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": frame["bucket"].iloc[:1], "filter": [fuse_filter(filter_keys(frame["digest"]))]})

    return snapshot.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")


def screened(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """Digests of `groups` that a filter of their bucket may hold."""

    def screen(groups: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        passed = np.zeros(len(groups), bool)
        if len(groups):
            keys = filter_keys(groups["digest"])
            for data in filters["filter"]:
                passed |= may_hold(data, keys)
        return groups.loc[passed, ["digest"]]

    return groups.select("bucket", "digest").groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(screen, "digest binary")


def grouped_by_batch(rows: DataFrame, batches: int) -> DataFrame:
    """Groups of equal digests: `digest`, the first row `keep` and the number of rows `n`.

    `rows` have a `digest`, a `bucket`, a `batch` below `batches` and a sortable `row`.
    """
    snapshots = hits = filters = None
    for batch in range(batches):
        new = rows.where(F.col("batch") == batch).groupBy("digest", "bucket").agg(F.min("row").alias("keep"), F.count("*").alias("n"))
        if snapshots is None:
            snapshots = stored(new)
            filters = stored(snapshot_filters(snapshots))
            continue
        new = stored(new)
        passed = screened(new, filters)
        found = stored(new.join(passed, "digest").drop("keep").join(snapshots.select("digest", "keep"), "digest"))
        fresh = stored(new.join(found, "digest", "left_anti"))
        hits = found if hits is None else hits.unionByName(found)
        snapshots = snapshots.unionByName(fresh)
        if batch < batches - 1:
            filters = filters.unionByName(stored(snapshot_filters(fresh)))
    if hits is None:
        return snapshots.select("digest", "keep", "n")
    more = hits.groupBy("digest").agg(F.sum("n").alias("more"))
    return snapshots.join(more, "digest", "left").select("digest", "keep", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))


def differing(docs: DataFrame, rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests whose texts are not all the same bytes.

    Only texts of rows in `groups` are looked at. Each task brings a group down to its least and
    greatest text before anything is moved, so a very large group costs no more than others.
    """
    wanted = with_group(rows, groups).where("n > 1").select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    texts = texts.select(normalised("text").alias("text"))
    ends = texts.groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    return ends.where("least <> greatest").select("digest")


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds `keep` and `n` of its group to each row; null if `groups` lack its digest."""
    hot = F.broadcast(groups.where(F.col("n") >= HOT))
    return rows.join(hot, "digest").unionByName(
        rows.join(hot, "digest", "left_anti").join(groups.where(F.col("n") < HOT), "digest", "left")
    )


def find_copies(docs: DataFrame, batches: int = 3) -> DataFrame:
    """For every row of `docs`, the row that stays of all with the same text.

    Texts are the same if they agree after runs of ASCII white space are made one space; null
    counts as empty. The row with the smallest `doc_id` stays; rows without an id come last, and
    of rows with equal ids one stays. Returns `doc_id`, `keep_id`, `group_size`, `kept` and
    `text_sha256`. `batches` is how many snapshots the ids are dealt to; it does not change the
    result.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2(normalised("text"), 256)).alias("digest"))
    digests = stored(digests.withColumn("spot", F.monotonically_increasing_id()))
    ids = digests.where("doc_id is not null")
    cuts = ids.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 and ids.take(1) else []
    late = [(F.col("doc_id").isNull() | (F.col("doc_id") > cut)).cast("int") for cut in cuts]
    buckets = digests.count() // BUCKET + 1
    rows = digests.select(
        "doc_id",
        "digest",
        "spot",
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "spot").alias("row"),
        sum(late, F.lit(0)).alias("batch"),
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    groups = stored(grouped_by_batch(rows, len(cuts) + 1))
    several = groups.where("n > 1")
    several = several.join(differing(docs, rows, several), "digest", "left_anti")
    own = F.col("keep").isNull()
    return with_group(rows, stored(several)).select(
        "doc_id",
        F.when(own, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (own | (F.col("keep.spot") == F.col("spot"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
