"""Alignment of two tokenizers over a corpus.

Tokens of both tokenizers are linked where they end at the same byte of a text. The texts are
tokenised once and their ids stored. A first pass over the ids finds the distinct pairs of linked
tokens and counts them: the pairs get a minimal perfect hash, every task adds its links to a dense
vector indexed by it, and the vectors are summed in a tree. A second pass aligns the documents
again and looks up how common each link is.

Linked tokens end alike, so the bytes of one end those of the other. There are thus no more
pairs than the two vocabularies have bytes, about a million, however large the corpus is. That
bounds the vectors and what is sent to tasks.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.hashing import PerfectHash
from aerowx.llm.packing import PATTERN, PLAIN
from aerowx.llm.tables import stored

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
"""Where both tokenizers always start a new token."""

ODD_SPACE = re.compile(r"\s\s|^\s|\s$")
"""A text without these can be split at every space."""

REMEMBERED = 500_000
"""Words whose tokens a task keeps at a time."""

IDS = "H"
"""How token ids are stored: in 16 bits, as both vocabularies have fewer than 65,536 tokens."""

PORTION = 2**21
"""Bytes of ids of one tokenizer that are aligned at a time; a longer document makes a portion by itself."""

FAN_IN = 16
"""Vectors that are summed into one at each level of the tree."""

SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Word(NamedTuple):
    """The stored ids of a word with the space before it, and those of each stretch that both split alike."""

    a: bytes
    b: bytes
    groups: str


class Vocabularies(NamedTuple):
    """The bytes of every token, by id."""

    a: list[bytes]
    b: list[bytes]


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> Vocabularies:
    """The tokens of `byte_bpe_50k` (A) and `piece_bpe_32k` (B) in a folder."""
    import sentencepiece

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return Vocabularies(
        [ranks.get(i, b"") for i in range(max(ranks) + 1)],
        [
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ],
    )


def split_words(text: str) -> list[str]:
    """A text cut where tokens never cross: at single spaces between other characters."""
    return SINGLE_SPACE.split(text) if ODD_SPACE.search(text) else text.split(" ")


def word_aligner(folder: str) -> Callable[[list[str]], list[Word | None]]:
    """Tokenises words by both vocabularies of a folder and groups the tokens that cover the same bytes.

    Special tokens' strings are plain text. A word whose tokens do not give its bytes back,
    as when a tokenizer replaces characters, has no alignment.
    """
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    a_bytes, b_bytes = vocabularies(folder)
    a_sizes, b_sizes = [*map(len, a_bytes)], [*map(len, b_bytes)]
    ranks = {token: rank for rank, token in enumerate(a_bytes) if token}
    merge = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def a_ids(word: str) -> list[int]:
        # Both splitters agree on common characters; others follow the tokenizer's own tables.
        if max(word) <= PLAIN and word.replace("\n", "").isprintable():
            return merge(word)
        return exact.encode(word, add_special_tokens=False).ids

    def align(word: str, b: list[int]) -> Word | None:
        a, data = a_ids(" " + word), b" " + word.encode()
        if b"".join([a_bytes[i] for i in a]) != data or b"".join([b_bytes[i] for i in b]) != data:
            return None
        groups = []
        i = j = 0
        while i < len(a):
            a_first, b_first = i, j
            a_size, b_size = a_sizes[a[i]], b_sizes[b[j]]
            i, j = i + 1, j + 1
            if a_size == b_size:
                groups.append(f"{a[a_first]}|{b[b_first]}")
                continue
            while a_size != b_size:
                if a_size < b_size:
                    a_size += a_sizes[a[i]]
                    i += 1
                else:
                    b_size += b_sizes[b[j]]
                    j += 1
            groups.append(f"{','.join(map(str, a[a_first:i]))}|{','.join(map(str, b[b_first:j]))}")
        return Word(array(IDS, a).tobytes(), array(IDS, b).tobytes(), ";".join(groups))

    return lambda words: [align(word, b) for word, b in zip(words, pieces.encode(words, num_threads=1), strict=True)]


class Known(dict):
    """Values of words worked out so far; `learn` gives those of a list of new ones."""

    def __init__(self, learn: Callable[[list[str]], list]):
        super().__init__()
        self.learn = learn

    def of(self, text: str | None) -> list:
        """The values of a text's words; none if the text is empty or a word has no value."""
        if not text:
            return []
        words = split_words(text)
        if len(self) > REMEMBERED:
            self.clear()
        if new := [word for word in set(words) if word not in self]:
            self.update(zip(new, self.learn(new), strict=True))
        values = [self[word] for word in words]
        return [] if None in values else values


def tokenised(docs: DataFrame, folder: str) -> DataFrame:
    """The ids `a` and `b` of each text by both tokenizers, and `groups_sha256`; all empty if they do not align."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Known(word_aligner(folder))
        for frame in frames:
            rows = []
            for text in frame["text"]:
                if words := known.of(text):
                    a, b, groups = zip(*words, strict=True)
                    rows.append((b"".join(a), b"".join(b), hashlib.sha256(";".join(groups).encode()).hexdigest()))
                else:
                    rows.append((b"", b"", ""))
            out = pd.DataFrame(rows, columns=["a", "b", "groups_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, a binary, b binary, groups_sha256 string")


class Links(NamedTuple):
    """Pairs of tokens that end together in a run of documents, and where each document's tokens and pairs end."""

    pairs: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    ends: np.ndarray


def portions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of `frames` in order, in runs of about `PORTION` bytes of ids."""
    for frame in frames:
        for _, rows in frame.groupby(frame["a"].map(len).cumsum() // PORTION):
            yield rows


def aligner(folder: str) -> Callable[[pd.DataFrame], Links]:
    """Links the stored ids of documents, all at once: both tokenizers cover the same bytes of each."""
    a_sizes, b_sizes = (np.array([*map(len, tokens)]) for tokens in vocabularies(folder))

    def link(rows: pd.DataFrame) -> Links:
        a, b = (np.frombuffer(b"".join(rows[side]), IDS).astype(np.int64) for side in "ab")
        a_ends, b_ends = (rows[side].map(len).to_numpy("int64").cumsum() // array(IDS).itemsize for side in "ab")
        a_bytes, b_bytes = a_sizes[a].cumsum(), b_sizes[b].cumsum()
        j = np.searchsorted(b_bytes, a_bytes)
        i = np.flatnonzero(b_bytes[j] == a_bytes)
        return Links(a[i] * len(b_sizes) + b[j[i]], a_ends, b_ends, np.searchsorted(i, a_ends))

    return link


def linked_pairs(tokens: DataFrame, folder: str) -> DataFrame:
    """Pairs of tokens that end together, as one number `pair`, and their links `n` in each task."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        link = aligner(folder)
        total = pd.Series(dtype="int64", index=pd.Index([], dtype="int64"))
        for rows in portions(frames):
            pairs, n = np.unique(link(rows).pairs, return_counts=True)
            total = pd.concat([total, pd.Series(n, pairs)]).groupby(level=0).sum()
        yield pd.DataFrame({"pair": total.index, "n": total.array}, dtype="int64")

    return tokens.select("a", "b").mapInPandas(count, "pair long, n long")


def summed_vector(found: DataFrame, index: PerfectHash, n: int) -> np.ndarray:
    """The links of each pair, as a dense vector indexed by the hash of the pair.

    Each task fills a vector of its own. Every level of the tree adds up `FAN_IN` of them, one
    by one, so no task and not the driver holds more than a few.
    """

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = np.zeros(n, np.int64)
        for frame in frames:
            np.add.at(vector, index.numbers(frame["pair"].to_numpy()), frame["n"].to_numpy())
        if vector.any():
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "vector": [vector.tobytes()]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = np.zeros(n, np.int64)
        for frame in frames:
            for part in frame["vector"]:
                vector += np.frombuffer(part, np.int64)
        if vector.any():
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "vector": [vector.tobytes()]})

    schema = "task int, vector binary"
    vectors, tasks = found.mapInPandas(fill, schema), found.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        vectors = vectors.repartition(tasks, "task").mapInPandas(add, schema)
    return sum((np.frombuffer(row["vector"], np.int64) for row in vectors.toLocalIterator()), np.zeros(n, np.int64))


def align_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """How the two tokenizers' tokens correspond in every row of `docs`.

    Returns `doc_id`; the numbers of tokens of each, `n_a` and `n_b`; `n_groups`, the shortest
    stretches that both split alike; `n_links`, the pairs of tokens that end together; `n_best`,
    the links as common in the corpus as any of their B token; `count_sum`, the links' counts in
    the corpus added up; and `groups_sha256`, a digest of the groups' ids.

    Null and empty texts, and those that a tokenizer does not give back unchanged, have zeros
    and an empty digest, and add no counts. Repeated rows count each time.
    """
    tokens = stored(tokenised(docs, folder))
    found = stored(linked_pairs(tokens, folder))
    pairs = np.sort(found.select("pair").distinct().toPandas()["pair"].to_numpy("int64"))
    index = PerfectHash.of(pairs)
    counts = summed_vector(found, index, len(pairs))
    keys = np.zeros_like(pairs)
    keys[index.numbers(pairs)] = pairs
    shared = docs.sparkSession.sparkContext.broadcast((index, keys, counts))

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, keys, counts = shared.value
        link, b_size = aligner(folder), len(vocabularies(folder).b)
        highest = np.zeros(b_size, np.int64)
        np.maximum.at(highest, keys % b_size, counts)
        for rows in portions(frames):
            pairs, a_ends, b_ends, ends = link(rows)
            at = index.numbers(pairs)
            if not np.array_equal(keys[at], pairs):
                raise ValueError("a pair of tokens is missing from the counts")
            count = counts[at]
            best, total = (np.append(0, values.cumsum())[ends] for values in (count == highest[pairs % b_size], count))
            sums = [np.diff(upto, prepend=0) for upto in (a_ends, b_ends, ends, ends, best, total)]
            out = pd.DataFrame(dict(zip(SUMS, sums, strict=True)), dtype="int64")
            out.insert(0, "doc_id", rows["doc_id"].array)
            yield out.assign(groups_sha256=rows["groups_sha256"].array)

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{name} long" for name in SUMS)
    return tokens.mapInPandas(look_up, f"doc_id {kind}, {fields}, groups_sha256 string")
