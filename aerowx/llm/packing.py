"""Packing tokenised documents into training sequences of fixed length.

Lengths are whole numbers below the sequence length, so their counts describe the whole
packing problem, however many documents there are. Large lengths are rounded up to the
longest of their group, in groups of equal cardinality; the few sizes left are packed by
column generation; actual documents then take the places of their rounded sizes, and small
documents go where they fit best. Plans hold ranges of equal places, not single documents.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.tables import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary splits text before merging bytes."""

SPECIAL = "<|endoftext|>"
PLAIN = "ɏ"
"""Words of characters up to this one are split alike by every version of Unicode's tables."""

REMEMBERED = 400_000
"""Words whose ids a task keeps at a time."""


def id_encoder(folder: str) -> Callable[[str], bytes]:
    """Token ids of a text, as little-endian 32-bit numbers, by the vocabulary `byte_bpe_50k`.

    Tokens never cross the start of a single space between words, so words are encoded once
    and remembered. Texts in which that does not hold, and unusual characters, go through the
    tokenizer as a whole.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merge = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known: dict[str, bytes] = {}

    def exact(text: str) -> bytes:
        return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word_ids(word: str) -> bytes:
        if max(word) <= PLAIN and word.replace("\n", "").isprintable():
            ids = np.array(merge(word), "<u4").tobytes()
        else:
            ids = exact(word)
        if len(word) < 64:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = ids
        return ids

    def encode(text: str) -> bytes:
        if not text:
            return b""
        if "  " in text or SPECIAL in text:
            return exact(text)
        first, *rest = text.split(" ")
        words = [first] * bool(first) + [" " + word for word in rest]
        return b"".join([known.get(word) or word_ids(word) for word in words])

    return encode


def token_pieces(docs: DataFrame, capacity: int, folder: str, end_id: int = 2) -> DataFrame:
    """Every document's ids, ended by `end_id`, cut into pieces of at most `capacity`.

    A longer document is cut into full pieces after a first one that takes the remainder.
    `task` and `nth` number the pieces of one length as they were written.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = id_encoder(folder)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for frame in frames:
            rows = []
            for at, text in enumerate(frame["text"]):
                ids = encode(text or "") + end
                n = len(ids) // 4
                stop = n % capacity or capacity
                start = piece = 0
                while start < n:
                    rows.append((at, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = frame["doc_id"].take(out.pop("at")).array
            out["nth"] = out.groupby("length").cumcount() + seen[out["length"]]
            seen += np.bincount(out["length"], minlength=capacity + 1)
            yield out.assign(task=task)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    )


def size_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, slack: float = 2e-4) -> list[tuple[np.ndarray, float]]:
    """How often to use which combination of `sizes`, close to the fewest sequences for `demand`.

    Columns are generated until no combination can lower the number of sequences by more
    than `slack` of it. Returns counts for each size with the (fractional) times to use them.
    """
    n = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    times = inverse @ demand
    while True:
        prices = inverse.sum(0)
        best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = n - np.searchsorted(sizes[::-1], room, "right")
            values = best[room - sizes[fits:]] + prices[fits:]
            at = int(values.argmax())
            if values[at] > best[room - 1]:
                best[room], chosen[room] = values[at], fits + at
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + slack:
            return [(patterns[:, i].astype(int), times[i]) for i in range(n)]
        column, room = np.zeros(n), capacity
        while room >= sizes.min():
            if chosen[room] < 0 or best[room] == best[room - 1]:
                room -= 1
                continue
            column[chosen[room]] += 1
            room -= sizes[chosen[room]]
        change = inverse @ column
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        times = np.maximum(times - ratio[leaving] * change, 0)
        times[leaving] = ratio[leaving]
        row = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, row)
        inverse[leaving] = row
        patterns[:, leaving] = column


class Places:
    """Ranges of places for documents, by length and rank, and ranges of sequences with equal room."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def open(self, n: int) -> tuple[int, int, int]:
        """`n` new sequences: first number, count, room."""
        self.sequences += n
        return self.sequences - n, n, self.capacity

    def put(self, length: int, rank: int, n: int, first: int, room: int) -> None:
        """The next `n` documents of a length go to sequences from `first`, one each."""
        self.rows.append((length, rank, n, first, self.capacity - room))

    def best_fit(self, length: int, rank: int, n: int) -> None:
        """Documents of one length go to the fullest sequences that have room, then to new ones."""
        while n:
            room = min((r for r, free in self.room.items() if r >= length and free), default=0)
            if room:
                first, count = self.room[room].pop()
            else:
                first, count, room = self.open(-(-n // (self.capacity // length)))
            each = min(room // length, n)
            used = min(count, n // each)
            for k in range(each):
                self.put(length, rank, used, first, room - k * length)
                rank += used
            n -= each * used
            self.room[room - each * length].append((first, used))
            if used < count:
                self.room[room].append((first + used, count - used))


def plan_places(counts: dict[int, int], capacity: int, groups: int = 48, small: int = 3) -> np.ndarray:
    """Places for documents of lengths below `capacity`, given the number of each length.

    Rows are length, first rank, number, first sequence and offset: documents of that length
    with those ranks go to that many sequences in turn. Lengths up to a `small`th of the
    capacity are left for the gaps. A planned sequence starts with a document of its first size
    and is not used once these run out; each further place takes the longest document left that
    its size allows, the last one the longest that fits.
    """
    places = Places(capacity)
    left, rank = np.zeros(capacity, np.int64), np.zeros(capacity, np.int64)
    for length, n in counts.items():
        left[length] = n

    def take(least: int, limit: int, most: int) -> tuple[int, int, int]:
        """Length, first rank and number of the longest documents left between `least` and `limit`."""
        fitting = np.flatnonzero(left[least : limit + 1])
        if not len(fitting):
            return 0, 0, most
        length = least + int(fitting[-1])
        n, first = min(most, int(left[length])), int(rank[length])
        left[length] -= n
        rank[length] += n
        return length, first, n

    lengths = np.flatnonzero(left * (np.arange(capacity) * small > capacity))[::-1]
    if len(lengths):
        up_to = np.cumsum(left[lengths])
        group = (up_to - left[lengths]) * groups // up_to[-1]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes, demand = lengths[starts], np.add.reduceat(left[lengths], starts)
        shortest = {int(size): int(low) + 1 for size, low in zip(sizes, [*sizes[1:], 0], strict=True)}
        planned = [(np.repeat(sizes, pattern).tolist(), int(times + 1e-6)) for pattern, times in size_patterns(sizes, demand, capacity)]
        for slots, times in sorted(planned, reverse=True):
            runs = [places.open(times)]
            for k, size in enumerate(slots):
                filled = []
                for first, n, room in runs:
                    while n:
                        limit = room if k and k == len(slots) - 1 else min(room, size)
                        length, ranked, used = take(0 if k else shortest[size], limit, n)
                        if length:
                            places.put(length, ranked, used, first, room)
                        if length or k:
                            filled.append((first, used, room - length))
                        first, n = first + used, n - used
                runs = filled
            for first, n, room in runs:
                places.room[room].append((first, n))
    for length in np.flatnonzero(left)[::-1].tolist():
        places.best_fit(length, int(rank[length]), int(left[length]))
    return np.array(places.rows, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, folder: str, capacity: int = 1024) -> DataFrame:
    """Packs all `docs` into as few sequences of at most `capacity` tokens as it can.

    Returns for every piece of a document `doc_id`, `piece`, `start`, `length`, `ids_crc32`,
    `sequence_id` and `offset`. Null texts count as empty and hold the end id alone; repeated
    rows are packed each. `folder` holds the tokenizer's files. Full pieces are sequences by
    themselves and only the lengths' counts reach Spark's driver.
    """
    pieces = stored(token_pieces(docs, capacity, folder))
    open_pieces = pieces.where(F.col("length") < capacity)
    by_task = stored(open_pieces.groupBy("length", "task").count())
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_places(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    stride = 1 << 44
    keys = plan[:, 0] * stride + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * stride + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    out = ("doc_id", "piece", "start", "length", "ids_crc32")
    packed = open_pieces.join(ranks, ["length", "task"]).withColumn("place", placed("length", F.col("before") + F.col("nth")))
    full = pieces.where(F.col("length") == capacity)
    own_sequence = F.shiftleft(F.col("task").cast("long") + 1, 40) + F.col("nth")
    return packed.select(*out, "place.sequence_id", "place.offset").unionByName(
        full.select(*out, own_sequence.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
