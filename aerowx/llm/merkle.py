"""A Merkle manifest of a dataset, with a proof for every row.

Every source has a tree over its rows' hashes, and a tree over the sources' roots gives the
root of the dataset. Proofs are made for whole stretches of leaves at once, as an octopus
multiproof: a stretch works out which nodes it cannot derive itself, fetches each of them
once, derives the nodes that its leaves share, and writes every leaf's proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.tables import shared_folder, stored

ARITY = 3
"""Neighbouring nodes that are hashed into one."""

STRETCH = 3**7
"""Leaves whose proofs are made together."""

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""Columns that a leaf covers, in this order."""

TOP = ""
"""Name of the tree over the sources' roots."""


def field_text(value: Column) -> Column:
    """A value with its length in bytes before it, so that values cannot run into each other; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(**changed: Column) -> Column:
    """Hash of a row's `FIELDS`, some of them `changed`."""
    return F.sha2(F.concat(*(field_text(changed.get(name, F.col(name))) for name in FIELDS)), 256)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each leaf's place `at` in its `tree`, the tree's `size`, and its `stretch`.

    Rows are sorted by `tree` and `order` over all tasks. Places follow from the numbers of a
    tree's rows in the tasks before, so no task holds a whole tree.
    """
    by = [F.col("tree"), *(F.col(name).asc_nulls_first() for name in order)]
    placed = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("spot", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("spot", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return (
        placed.join(runs, ["tree", "part"])
        .withColumn("at", F.col("spot") + F.col("shift"))
        .withColumn("stretch", F.floor(F.col("spot") / STRETCH))
        .drop("spot", "part", "shift")
    )


def grown(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes of the trees over `leaves`, written to `folder` level by level.

    Columns are `tree`, `at` and `node`, the `level` from 0 for the leaves, and the `size` of the
    level, which is 1 for roots. A level has a third of the nodes of the one below it.
    """
    level, nodes = 0, leaves.select("tree", "at", "size", "node")
    largest = leaves.agg(F.max("size")).first()[0] or 1
    nodes.write.parquet(f"{folder}/level=0")
    while largest > 1:
        below = leaves.sparkSession.read.schema(nodes.schema).parquet(f"{folder}/level={level}")
        run = F.array_sort(F.collect_list(F.struct("at", "node")))
        nodes = (
            below.where("size > 1")
            .groupBy("tree", F.floor(F.col("at") / ARITY).alias("at"), F.ceil(F.col("size") / ARITY).alias("size"))
            .agg(F.sha2(F.array_join(F.transform(run, lambda x: x["node"]), ""), 256).alias("node"))
        )
        level, largest = level + 1, -(-largest // ARITY)
        nodes.write.parquet(f"{folder}/level={level}")
    return leaves.sparkSession.read.schema(f"{nodes._jdf.schema().toDDL()}, level int").parquet(folder)


def missing_nodes(held: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and place of all nodes that the leaves at `held` need and cannot derive, each once."""
    known, level, out = set(held), 0, []
    while size > 1:
        above = {at // ARITY for at in known}
        out += [(level, at) for up in sorted(above) for at in range(ARITY * up, min(ARITY * up + ARITY, size)) if at not in known]
        known, size, level = above, -(-size // ARITY), level + 1
    return out


def hash_of(text: str) -> str:
    """Lowercase hex SHA-256 of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


class Branches:
    """Sides of the paths from known leaves of one tree to its root."""

    def __init__(self, nodes: dict[tuple[int, int], str], held: Iterable[int], size: int):
        self.nodes, self.sizes = nodes, [size]
        known = set(held)
        while size > 1:
            level = len(self.sizes)
            known, size = {at // ARITY for at in known}, -(-size // ARITY)
            for at in known:
                nodes[level, at] = hash_of("".join(self.run(level - 1, at)))
            self.sizes.append(size)
        self.known: dict[tuple[int, int], list[tuple[str, str]]] = {(len(self.sizes) - 1, 0): []}

    def run(self, level: int, up: int) -> list[str]:
        """The nodes of a level that the node `up` of the next one covers."""
        return [self.nodes[level, at] for at in range(ARITY * up, min(ARITY * up + ARITY, self.sizes[level]))]

    def sides(self, at: int, level: int = 0) -> list[tuple[str, str]]:
        """What stands left and right of the path from a node, level by level; worked out once for each node."""
        if (level, at) not in self.known:
            run, inside = self.run(level, at // ARITY), at % ARITY
            beside = ("".join(run[:inside]), "".join(run[inside + 1 :]))
            self.known[level, at] = [beside, *self.sides(at // ARITY, level + 1)]
        return self.known[level, at]


def proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """A proof for each of the `leaves`, and the root that their `shown` hashes lead to.

    `leaves` are numbered rows with `tree`, `at`, `size`, `stretch`, `node` and `shown`, and the
    place `top_at` of their tree among `top_size` sources. Any selection of a dataset's leaves
    will do. Adds `subroot`, `root`, `proof_sha256` and `folded_root`.
    """

    def needs(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for (tree, size), part in frame.groupby(["tree", "size"]):
            rows += [(tree, *place) for place in missing_nodes(part["at"], size)]
        tops = frame.drop_duplicates("tree")
        rows += [(TOP, *place) for place in missing_nodes(tops["top_at"], tops["top_size"].iat[0])]
        return pd.DataFrame(rows, columns=["tree", "level", "at"]).assign(stretch=frame["stretch"].iat[0])

    places = leaves.select("stretch", "tree", "at", "size", "top_at", "top_size")
    wanted = places.groupBy("stretch").applyInPandas(needs, "tree string, level int, at long, stretch long")
    fetched = wanted.join(nodes.select("tree", "level", "at", "node"), ["tree", "level", "at"])
    added = ["subroot", "root", "proof_sha256", "folded_root"]

    def expand(frame: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return frame.assign(**dict.fromkeys(added, ""))
        known: dict[str, dict[tuple[int, int], str]] = {TOP: {}}
        for tree, level, at, node in fetched[["tree", "level", "at", "node"]].itertuples(index=False):
            known.setdefault(tree, {})[level, at] = node
        trees = {}
        for (tree, size, top_at), part in frame.groupby(["tree", "size", "top_at"]):
            own = known.setdefault(tree, {})
            own.update(((0, at), node) for at, node in zip(part["at"], part["node"], strict=True))
            trees[tree] = branches = Branches(own, part["at"], size)
            known[TOP][0, top_at] = own[len(branches.sizes) - 1, 0]
        tops = frame.drop_duplicates("tree")
        top = Branches(known[TOP], tops["top_at"], tops["top_size"].iat[0])
        root = known[TOP][len(top.sizes) - 1, 0]
        rows = []
        for tree, at, top_at, shown in frame[["tree", "at", "top_at", "shown"]].itertuples(index=False):
            path = trees[tree].sides(at) + top.sides(top_at)
            for left, right in path:
                shown = hash_of(left + shown + right)
            rows.append((known[TOP][0, top_at], root, hash_of("".join(left + right for left, right in path)), shown))
        return pd.concat([frame.reset_index(drop=True), pd.DataFrame(rows, columns=added)], axis=1)

    schema = f"{leaves._jdf.schema().toDDL()}, {', '.join(f'{name} string' for name in added)}"
    return leaves.groupBy("stretch").cogroup(fetched.groupBy("stretch")).applyInPandas(expand, schema)


def verify_rows(docs: DataFrame, shown: dict[str, Column]) -> DataFrame:
    """Proves every row of `docs`, and checks the rows that readers are shown against the proofs.

    `shown` gives columns whose shown values may differ from the true ones. Returns `doc_id`,
    `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root` and `verified`.

    Rows are ordered by `doc_id`, nulls first, and equal ids by their hashes. Nulls are hashed as
    such and differ from empty texts; rows without a source form a source of their own.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    hashed = stored(docs.select("doc_id", source.alias("tree"), leaf_hash().alias("node"), leaf_hash(**shown).alias("shown")))
    leaves = stored(numbered(hashed, ["doc_id", "node"]))
    nodes = grown(leaves, shared_folder(docs.sparkSession))
    roots = nodes.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "node")
    tops = stored(numbered(roots, ["source"]))
    nodes = nodes.unionByName(grown(tops, shared_folder(docs.sparkSession)))
    of_source = tops.select(F.col("source").alias("tree"), F.col("at").alias("top_at"), F.col("size").alias("top_size"))
    proved = proofs(leaves.join(of_source, "tree"), nodes)
    return proved.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def without_line_ends() -> dict[str, Column]:
    """Texts that have lost their line ends in half of all rows, chosen by a checksum of their ids."""
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    return {"text": F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
