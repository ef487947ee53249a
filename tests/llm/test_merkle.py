"""The dataset manifest against trees built directly, on rows made up here."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest

from aerowx.llm import merkle


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(paths: dict, level: list[tuple[str, list]]) -> str:
    """Root of a level of nodes, each with the rows below it; adds their siblings to `paths`."""
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for i, (_, rows) in enumerate(run):
                beside = ([n for n, _ in run[:i]], [n for n, _ in run[i + 1 :]])
                for row in rows:
                    paths[row].append(beside)
        level = [(digest([n for n, _ in run]), [row for _, rows in run for row in rows]) for run in runs]
    return level[0][0]


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    paths: dict = {i: [] for i in range(len(rows))}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
    subroots = {}
    for source in sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = [i for i in order if rows[i][1] == source]
        subroots[source] = climb(paths, [(leaf(rows[i]), [i]) for i in own]), own
    root = climb(paths, list(subroots.values()))
    out = []
    for i, row in enumerate(rows):
        text = row[4]
        if row[0] is not None and crc32(str(row[0]).encode()) % 2 == 0 and text is not None:
            text = text.replace("\n", "")
        folded = leaf((*row[:4], text))
        for left, right in paths[i]:
            folded = digest([*left, folded, *right])
        proof = digest([n for left, right in paths[i] for n in left + right])
        out.append((row[0], leaf(row), subroots[row[1]][0], root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize(("n", "stretch"), [(1, 9), (3, 9), (4, 9), (200, 9), (200, 3**7)])
def test_manifest_equals_plain_trees(spark, monkeypatch, n, stretch):
    monkeypatch.setattr(merkle, "STRETCH", stretch)
    rng = random.Random(n)
    rows = [(i * 7 - 90, rng.choice(["a", "a", "a", "B", "é", "", None]), rng.choice(["en", None]), i, f"line {i}\nnext 🙂") for i in range(n)]
    if n == 200:
        rows += [(None, "a", None, None, None), (1000, "a", "en", 3, ""), (1001, "a", "en", 3, None), (5, "lone", "en", 1, "x\n"), (6, "z", "en", 1, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    got = merkle.verify_rows(docs, merkle.without_line_ends()).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_manifest(rows)))
    assert n < 200 or {row["verified"] for row in got} == {True, False}


def test_manifest_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string, node string")
    assert merkle.verify_rows(docs, merkle.without_line_ends()).count() == 0


def test_missing_nodes_are_the_least_union():
    assert merkle.missing_nodes(range(9), 9) == []
    assert merkle.missing_nodes([0, 1], 7) == [(0, 2), (1, 1), (1, 2)]
    assert merkle.missing_nodes([6], 7) == [(1, 0), (1, 1)]
