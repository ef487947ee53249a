"""Whole-text copies against a plain grouping, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerowx.llm import exact_copies


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    kinds = [f"text {i}\n\t of  a kind" for i in range(40)] + ["", " ", None, "\n", "a b", "a b", "a  b", " a b"]
    rows = [(i, rng.choice(kinds)) for i in range(-100, 300)] + [(1000 + i, "text 3 of a kind") for i in range(200)]
    return rows + [(None, "text 5 of a kind"), (None, "only here"), (None, "only here"), (2000, "twice"), (2000, "twice"), (2001, "x" * 100_000)]


@pytest.mark.parametrize(("batches", "bucket", "hot"), [(1, 50_000, 100_000), (3, 50_000, 100_000), (4, 10, 20)])
def test_copies_equal_plain_groups(spark, texts, monkeypatch, batches, bucket, hot):
    monkeypatch.setattr(exact_copies, "BUCKET", bucket)
    monkeypatch.setattr(exact_copies, "HOT", hot)
    docs = spark.createDataFrame([(*row, b"x") for row in texts], "doc_id long, text string, digest binary").repartition(6)
    got = exact_copies.find_copies(docs, batches).collect()
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    want = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, ids[0], len(ids), at == 0, digest) for at, i in enumerate(ids)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_texts_that_only_share_a_digest_stay(spark, monkeypatch):
    # A digest of one value stands in for a collision.
    real = F.sha2
    monkeypatch.setattr(exact_copies.F, "sha2", lambda text, bits: real(F.substring(text, 1, 1), bits))
    docs = spark.createDataFrame([(1, "a one"), (2, "a two"), (3, "b"), (4, "b")], "doc_id long, text string")
    got = exact_copies.find_copies(docs).orderBy("doc_id").collect()
    assert [(row["keep_id"], row["kept"]) for row in got] == [(1, True), (2, True), (3, True), (3, False)]


def test_copies_of_no_rows(spark):
    assert exact_copies.find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
