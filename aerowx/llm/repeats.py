"""Exact removal of long byte strings that occur earlier in a corpus, by suffix arrays.

Every string of `LENGTH` bytes has an anchor, the run of `GRAM` bytes in it with the smallest
hash, so equal strings have equal anchors at equal places. Neighbouring strings with one anchor
make up a stretch. Stretches that occur as a whole elsewhere are settled by their hashes; where
different stretches share an anchor, their bytes go to one shard. A shard sorts its suffixes
by Larsson-Sadakane refinement, and common prefixes by Kasai's relation show which strings are
equal. Anchors with more text than a shard holds are merged across shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.tables import stored

LENGTH = 100
GRAM = 32
PIECE = 1 << 20
"""Bytes of text that are searched for anchors at a time."""

SHARD = 1 << 21
"""Bytes in one suffix array."""

SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64, endpoint=False)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the `GRAM` bytes from each position, by doubling the length."""
    hashes, size = SPREAD[data], 1
    for factor in ODD:
        hashes = hashes[:-size] * factor + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(31)
    return hashes * ODD[0]


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of several texts in `data`: hash of the anchor, first string and number of strings."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty.view(np.uint64), empty, empty
    hashes = gram_hashes(data)
    low = np.uint64((1 << 24) - 1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, LENGTH - GRAM + 1
    while reach < width:
        step = min(reach, width - reach)
        best, reach = np.minimum(best[:-step], best[step:]), reach + step
    anchor = (best & low).astype(np.int64)
    first = np.union1d(np.flatnonzero(np.diff(anchor, prepend=-1)), starts[starts < len(anchor)])
    text = np.searchsorted(starts, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(anchor)), ends[text] - LENGTH + 1)
    real = last > first
    return hashes[anchor[first[real]]], first[real], (last - first)[real]


def find_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of each document, with those that occur earlier in the same piece marked as repeats."""
    digest = xxhash.xxh3_64_intdigest

    def piece(texts: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        joined = b"".join(text for *_, text in texts)
        sizes = np.array([len(text) for *_, text in texts])
        starts = np.cumsum(sizes) - sizes
        anchors, first, n = stretches(np.frombuffer(joined, np.uint8), starts, starts + sizes)
        text = np.searchsorted(starts, first, "right") - 1
        ids = np.array([row[:3] for row in texts], np.int64)[text]
        whole = [digest(joined[a:b]) for a, b in zip(first.tolist(), (first + n + LENGTH - 1).tolist(), strict=True)]
        rows = pd.DataFrame(
            {
                "anchor": anchors.view(np.int64), "whole": np.array(whole, np.uint64).view(np.int64),
                "doc": ids[:, 0], "twin": ids[:, 1], "start": ids[:, 2] + first - starts[text], "n": n.astype("int16"),
            }
        )
        rows = rows.sort_values(["whole", "doc", "twin", "start"], ignore_index=True)
        same = rows[["doc", "twin", "start"]].eq(rows[["doc", "twin", "start"]].shift()).all(axis=1)
        again = rows["whole"].to_numpy()[1:] == rows["whole"].to_numpy()[:-1]
        return rows.assign(repeat=np.r_[False, again][: len(rows)])[~same.to_numpy()]

    for frame in frames:
        texts: list[tuple[int, int, int, bytes]] = []
        size = 0
        for doc, twin, text in zip(frame["doc"], frame["twin"], frame["text"], strict=True):
            data = text.encode("utf-8", "replace")
            for start in range(0, max(1, len(data) - LENGTH + 1), PIECE):
                part = data[start : start + PIECE + LENGTH - 1]
                if len(part) >= LENGTH:
                    texts.append((doc, twin, start, part))
                    size += len(part)
                if size >= PIECE:
                    yield piece(texts)
                    texts, size = [], 0
        if texts:
            yield piece(texts)


def copied_places(rows: pd.DataFrame, last: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted rows have the place of the row before, and the last place.

    A document that stands in several rows gives each of its places as often.
    """
    places = rows[["doc", "twin", "start"]].to_numpy(np.int64)
    first = last is not None and bool((places[0] == last).all())
    return np.r_[first, (places[1:] == places[:-1]).all(axis=1)], places[-1]


def settle_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drops stretches with an anchor of their own; marks repeats, and others with their anchor as open.

    Rows come sorted by anchor, content and place; only the last new stretch is held back.
    """
    last_anchor = last_whole = last_place = None
    held = None
    for frame in frames:
        yield frame[frame["repeat"]].assign(open=False)
        rows = frame[~frame["repeat"]]
        if rows.empty:
            continue
        anchor, whole = rows["anchor"].to_numpy(), rows["whole"].to_numpy()
        again = np.r_[anchor[0] == last_anchor and whole[0] == last_whole, (anchor[1:] == anchor[:-1]) & (whole[1:] == whole[:-1])]
        last_anchor, last_whole = anchor[-1], whole[-1]
        copied, last_place = copied_places(rows, last_place)
        yield rows[again & ~copied].assign(open=False)
        fresh = rows[~again].assign(open=False)
        if held is not None:
            fresh = pd.concat([held, fresh])
        if fresh.empty:
            continue
        keys = fresh["anchor"].to_numpy()
        shared = keys[1:] == keys[:-1]
        fresh["open"] = fresh["open"].to_numpy() | np.r_[False, shared] | np.r_[shared, False]
        held = fresh.iloc[-1:]
        done = fresh.iloc[:-1]
        yield done[done["open"]]
    if held is not None:
        yield held[held["open"]]


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions with at least `LENGTH` bytes `left` in their row, sorted by these bytes.

    Starts from eight bytes and refines by the ranks further on; groups of one are final.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    starts = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
    rank[order] = np.repeat(starts, np.diff(np.r_[starts, n]))
    depth = 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        sizes = np.diff(np.r_[np.flatnonzero(np.r_[True, np.diff(rank[order]) != 0]), n])
        at = np.flatnonzero(np.repeat(sizes > 1, sizes))
        open_ = order[at]
        beyond = np.where(left[open_] > step, rank[np.minimum(open_ + step, n - 1)], -1)
        inner = np.lexsort((beyond, rank[open_]))
        open_, beyond = open_[inner], beyond[inner]
        order[at] = open_
        group = rank[open_]
        new = np.r_[True, (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1])][: len(open_)]
        rank[open_] = at[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
        depth += step
    return order[left[order] >= LENGTH]


def common_prefixes(data: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in `order` shares with the one before it, within its row.

    By Kasai's relation a suffix shares one byte less than the suffix one position earlier, if
    both have neighbours that follow each other; only the first of such a chain is compared.
    """
    before = np.full(len(data), -2, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    if not len(at):
        return np.zeros(len(order), np.int64)
    other = before[at]
    chain = np.r_[False, (np.diff(at) == 1) & (np.diff(other) == 1)]
    heads = np.flatnonzero(~chain)
    shared = np.zeros(len(heads), np.int64)
    most = np.minimum(left[at[heads]], left[other[heads]])
    going = np.arange(len(heads))
    while len(going):
        a, b = at[heads[going]] + shared[going], other[heads[going]] + shared[going]
        going = going[(shared[going] < most[going]) & (data[np.minimum(a, len(data) - 1)] == data[np.minimum(b, len(data) - 1)])]
        shared[going] += 1
    head = np.maximum.accumulate(np.where(chain, 0, np.arange(len(at))))
    lengths = np.zeros(len(data), np.int64)
    lengths[at] = shared[np.searchsorted(heads, head)] - (at - at[head])
    return lengths[order]


def repeats_in_shard(rows: pd.DataFrame, split: bool) -> pd.DataFrame:
    """Strings of a shard that occur earlier in it; for a `split` anchor also all others, with their hash.

    Rows with one anchor are in the order of their documents, so the earliest place comes first.
    """
    joined = b"".join(rows["bytes"])
    data = np.frombuffer(joined, np.uint8)
    sizes = rows["n"].to_numpy(np.int64) + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    left = np.repeat(begins + sizes, sizes) - np.arange(len(data))
    order = suffix_order(data, left)
    new = common_prefixes(data, order, left) < LENGTH
    new[:1] = True
    groups = np.flatnonzero(new)
    earliest = np.minimum.reduceat(order, groups)
    later = np.ones(len(data), bool)
    later[earliest] = False
    later[left < LENGTH] = False
    edges = np.flatnonzero(np.diff(np.r_[False, later, False]))
    first, n = edges[::2], edges[1::2] - edges[::2]
    strings = [None] * len(first)
    if split:
        first, n = np.r_[first, earliest], np.r_[n, np.ones(len(earliest), np.int64)]
        strings += [xxhash.xxh3_128_digest(joined[i : i + LENGTH]) for i in earliest.tolist()]
    row = np.searchsorted(begins, first, "right") - 1
    out = rows[["doc", "twin"]].iloc[row].reset_index(drop=True)
    return out.assign(start=rows["start"].to_numpy()[row] + first - begins[row], n=n, string=strings)


def search_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts rows, sorted by anchor, into shards and searches each."""
    held: list[pd.DataFrame] = []
    size, split = 0, None
    last_anchor = last_place = None
    for frame in frames:
        if frame.empty:
            continue
        anchor = frame["anchor"].to_numpy()
        copied, last_place = copied_places(frame, last_place)
        copied &= np.r_[anchor[0] == last_anchor, anchor[1:] == anchor[:-1]]
        last_anchor = anchor[-1]
        frame = frame[~copied]
        for at in range(0, len(frame), 4096):
            held.append(frame.iloc[at : at + 4096])
            size += int(held[-1]["n"].sum()) + LENGTH * len(held[-1])
            if size < SHARD:
                continue
            rows = pd.concat(held)
            last = rows["anchor"].iat[-1]
            for part, is_split in ((rows[rows["anchor"] == split], True), (rows[(rows["anchor"] != split) & (rows["anchor"] != last)], False)):
                if len(part):
                    yield repeats_in_shard(part, is_split)
            rest = rows[(rows["anchor"] == last) & (last != split)]
            size = int(rest["n"].sum()) + LENGTH * len(rest)
            held = [rest]
            if size >= SHARD:
                yield repeats_in_shard(rest, True)
                held, size, split = [], 0, last
    if held:
        rows = pd.concat(held)
        for part, is_split in ((rows[rows["anchor"] == split], True), (rows[rows["anchor"] != split], False)):
            if len(part):
                yield repeats_in_shard(part, is_split)


def without_spans(text: str, spans: list | None) -> tuple[bytes, int, int, int]:
    """What is left of a text, its bytes, and how many bytes and runs of bytes were taken out."""
    data = text.encode("utf-8", "replace")
    parts, at, removed, runs = [], 0, 0, 0
    end = -1
    for start, n in sorted((span["start"], span["n"]) for span in (spans if spans is not None else ())):
        stop = start + n + LENGTH - 1
        if start > end:
            runs += 1
            parts.append(data[max(at, 0) : start])
            removed += stop - start
        elif stop > end:
            removed += stop - end
        end = max(end, stop)
        at = end
    parts.append(data[at:])
    return b"".join(parts), len(data), removed, runs


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Runs of strings in `texts` that start earlier elsewhere: `doc`, `twin`, `start` and their number `n`."""
    key = ["doc", "twin"]
    places = "doc long, twin long, start long, n short"
    found = texts.mapInPandas(find_stretches, f"anchor long, whole long, {places}, repeat boolean")
    found = found.repartition("anchor").sortWithinPartitions("anchor", "whole", *key, "start")
    settled = stored(found.mapInPandas(settle_stretches, f"anchor long, whole long, {places}, repeat boolean, open boolean").drop("whole", "repeat"))
    wanted = settled.where("open").groupBy(*key).agg(F.collect_list(F.struct("anchor", "start", "n")).alias("cuts"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, twin, text, cuts in zip(frame["doc"], frame["twin"], frame["text"], frame["cuts"], strict=True):
                data = text.encode("utf-8", "replace")
                rows += [(c["anchor"], doc, twin, c["start"], c["n"], data[c["start"] : c["start"] + c["n"] + LENGTH - 1]) for c in cuts]
            yield pd.DataFrame(rows, columns=["anchor", *key, "start", "n", "bytes"])

    rows = texts.join(wanted, key)
    shards = rows.mapInPandas(cut, f"anchor long, {places}, bytes binary").repartition("anchor").sortWithinPartitions("anchor", *key, "start")
    searched = stored(shards.mapInPandas(search_shards, "doc long, twin long, start long, n long, string binary"))
    place = F.struct(*key, "start")
    across = searched.where("string is not null").withColumn("first", F.min(place).over(Window.partitionBy("string")))
    return (
        settled.where("not open").select(*key, "start", F.col("n").cast("long").alias("n"))
        .unionByName(searched.where("string is null").drop("string"))
        .unionByName(across.where(place != F.col("first")).drop("string", "first"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Takes out of every text the bytes covered by a string of `LENGTH` bytes that starts earlier.

    Earlier means in a document with a smaller `doc_id`, or before in the same one; strings
    are compared as they were before anything was taken out. Returns for every row `doc_id`,
    `n_bytes`, `n_removed`, `n_spans` and `kept_sha256`. Null texts count as empty. Documents
    without an id come last; different texts under one id are told apart by their hash and have
    an arbitrary order, and rows equal in both are one document.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(text).alias("twin"),
        text.alias("text"),
        "doc_id",
    )
    spans = repeated_strings(texts.select("doc", "twin", "text")).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            kept, n, removed, runs = without_spans(text, own)
            rows.append((n, removed, runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(spans, ["doc", "twin"], "left").select("doc_id", report("text", "spans").alias("out")).select("doc_id", "out.*")
