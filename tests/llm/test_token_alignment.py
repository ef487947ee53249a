"""Token alignment against a plain computation over whole texts made up here, and the hashes it uses."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from aerowx.llm import alignment
from aerowx.llm.hashing import PerfectHash, fuse_filter, may_hold

ODD = [
    None, "", " ", "  ", "\n", "a  b", " x \n y\n\n  z ", "foo\n \nbar", "a b c", "<|endoftext|> <s> </s> x", "a▁b c",
    "x\x00y z", "\x1c a b", "　 a b", "日本 語 x", "it's 12 !?", "tab\t q", "🙂 é", "a\x85 b", "same words", "same words",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzäéßñ.,'-0", k=rng.randint(1, 12))) for _ in range(300)]
    return ODD + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(60)] + [" ".join(vocabulary * 2)]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The same columns from whole texts, with the byte ends of all tokens side by side."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def ends(parts: list[bytes]) -> list[int]:
        return np.cumsum([len(part) for part in parts]).tolist()

    found = []
    for text in texts:
        a = whole.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_parts = [bytes(byte_of[c] for c in whole.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        b_parts = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names, strict=True)]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == b" " + text.encode():
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = ends(a_parts), ends(b_parts)
        cuts = sorted({*a_ends} & {*b_ends})
        links = [(a[a_ends.index(c)], b[b_ends.index(c)]) for c in cuts]
        groups = [
            ",".join(str(i) for i, e in zip(a, a_ends, strict=True) if low < e <= cut) + "|" + ",".join(str(i) for i, e in zip(b, b_ends, strict=True) if low < e <= cut)
            for low, cut in zip([0, *cuts], cuts, strict=False)
        ]
        found.append((a, b, links, groups))
    counts = Counter(link for _, _, links, _ in found for link in links)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, links, groups in found
    ]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_alignment_equals_whole_texts(spark, texts, monkeypatch, fan_in):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(7)
    got = alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == plain_alignment(texts)


def test_alignment_of_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id int, text string")
    got = alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted(row["count_sum"] for row in got) == [0, 4, 4]
    assert alignment.align_tokens(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 3_000])
def test_hashes_know_their_keys(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))
    data = fuse_filter(np.r_[keys, keys])
    assert may_hold(data, keys).all()
    assert may_hold(data, rng.integers(0, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.01
