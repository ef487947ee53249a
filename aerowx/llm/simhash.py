"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are read as eight bytes at fixed positions. Two that differ in at
most four bits share at least four of the eight bytes, so the inverted index has one posting
list for every choice of four positions and their values: whatever shares a list has reached
the guaranteed count, and its bit distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.tables import stored
from aerowx.operators.components import connected_components

SMALL_LIST = 16
"""Posting lists up to this long are compared pair by pair, all lists of a batch at once."""


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words.

    A to Z are lower-cased and words end at ASCII white space. Repeated shingles count each
    time, and a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k : k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, *carried: str) -> DataFrame:
    """`doc_id`, its SimHash `fp` and the `carried` columns for every row; null texts count as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fp"), *carried)


def postings(fps: DataFrame, distance: int) -> DataFrame:
    """A row for each fingerprint and posting list: `bytes_at`, `value`, `fp`."""
    masks = [
        int(np.array([sum(255 << 8 * i for i in kept)], np.uint64).view(np.int64)[0])
        for kept in combinations(range(8), 8 - distance)
    ]
    lists = F.array(*(F.col("fp").bitwiseAND(F.lit(mask)) for mask in masks))
    return fps.select(F.posexplode(lists).alias("bytes_at", "value"), "fp")


def tree_links(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within `distance` would connect, at most one per fingerprint.

    Searches outward from one fingerprint at a time among those not yet reached, so a dense
    group costs few comparisons and never makes all its pairs.
    """
    found = []
    while len(fps) > 1:
        frontier, fps = [fps[0]], fps[1:]
        while frontier and len(fps):
            at = frontier.pop()
            near = np.bitwise_count(fps ^ at) <= distance
            if near.any():
                reached, fps = fps[near], fps[~near]
                found.append((np.full(len(reached), at, reached.dtype), reached))
                frontier.extend(reached)
    return found


def list_links(lists: np.ndarray, fps: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal numbers in `lists`."""
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[starts, len(lists)])
    small = np.repeat(sizes <= SMALL_LIST, sizes) & np.repeat(sizes > 1, sizes)
    keys, members = lists[small], fps[small]
    for step in range(1, min(SMALL_LIST, len(keys))):
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(members[step:] ^ members[:-step]) <= distance)
        yield members[:-step][near], members[step:][near]
    for i in np.flatnonzero(sizes > SMALL_LIST):
        yield from tree_links(fps[starts[i] : starts[i] + sizes[i]], distance)


def fingerprint_links(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints within `distance` bits, directly or in steps."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        at, value = rows["bytes_at"].to_numpy(), rows["value"].to_numpy()
        lists = np.cumsum(np.r_[False, (at[1:] != at[:-1]) | (value[1:] != value[:-1])][: len(rows)])
        found = [*list_links(lists, rows["fp"].to_numpy().view(np.uint64), distance)]
        a, b = (np.concatenate([pair[i] for pair in found] or [np.empty(0, np.uint64)]) for i in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the list that may go on in the next frame
        held_key = None
        for frame in frames:
            if frame.empty:
                continue
            key = (frame["bytes_at"].iat[-1], frame["value"].iat[-1])
            goes_on = (frame["bytes_at"] == key[0]) & (frame["value"] == key[1])
            if key != held_key:
                yield links(pd.concat([*held, frame[~goes_on]]))
                held, held_key = [], key
            held.append(frame[goes_on])
        if held:
            yield links(pd.concat(held))

    rows = postings(fps, distance).repartition("bytes_at", "value").sortWithinPartitions("bytes_at", "value")
    return rows.mapInPandas(scan, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`doc_id`, `fp` and `root`, which rows of one group share, for every row of `docs`.

    Equal fingerprints are merged first, so copies are never paired.
    """
    marked = stored(fingerprints(docs, shingle))
    distinct = marked.select("fp").distinct()
    roots = connected_components(fingerprint_links(distinct, distance), stored).withColumnRenamed("node", "fp")
    return marked.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most `distance` differing bits.

    Returns `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest `doc_id`
    that links reach, for every row of `docs`. Texts without words have fingerprint zero and
    are linked like any other. Repeated rows stay; a group of rows without ids has a null
    `component_id`.
    """
    groups = stored(near_duplicate_groups(docs, shingle, distance))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`docs` with one row, that of the smallest `doc_id`, for each group of near duplicates.

    Where rows share an id, or have none, their fingerprints tell them apart.
    """
    groups = stored(near_duplicate_groups(docs, shingle, distance))
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "fp")).alias("first"))
    first = first.select("first.doc_id", "first.fp")
    shared = stored(groups.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"))
    plain = first.join(shared, first["doc_id"].eqNullSafe(shared["doc_id"]), "left_anti")
    unclear = docs.join(shared, docs["doc_id"].eqNullSafe(shared["doc_id"]), "left_semi")
    marks = fingerprints(unclear.select(F.struct("*").alias("row"), "doc_id", "text"), shingle, "row")
    chosen = marks.join(
        first, marks["doc_id"].eqNullSafe(first["doc_id"]) & (marks["fp"] == first["fp"]), "left_semi"
    )
    return docs.join(plain, "doc_id", "left_semi").unionByName(
        chosen.dropDuplicates(["doc_id", "fp"]).select("row.*")
    )
