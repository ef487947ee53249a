"""Streams over part files in any order, and stored tables that batches must leave alone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from aerowx.operators import decode
from aerowx.operators.components import connected_components
from aerowx.plans.storage import IncrementalCleanLoad, _stations
from aerowx.sources.tables import Tables
from aerowx.streaming import jobs


def test_stream_keeps_lines_of_older_loads_and_resumes(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).archive_lines
    middle = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    table, root = f"{tmp_path}/archive_lines.parquet", f"{tmp_path}/work"
    lines.where(F.col("loaded_at") > F.lit(middle)).repartition(2).write.parquet(table)
    first, _ = jobs.ingest_archive(spark, str(tmp_path), root)
    newer = first.count()
    lines.where(F.col("loaded_at") <= F.lit(middle)).repartition(2).write.mode("append").parquet(table)
    both, _ = jobs.ingest_archive(spark, str(tmp_path), root)
    assert 0 < newer < both.count() == decode.decode_archive_lines(lines).count()


def test_batch_of_one_year_leaves_files_of_the_other(spark, sf001, tmp_path):
    loader = IncrementalCleanLoad(spark, str(tmp_path), _stations(spark, sf001))
    lines = Tables(spark, sf001).archive_lines
    year = F.regexp_extract("source_file", r"/(\d{4})/", 1)
    loader.apply(lines.where(year == "2023"), "a")

    def files() -> set[Path]:
        return {p.relative_to(tmp_path) for p in Path(tmp_path, "clean").rglob("year=2023/*.parquet")}

    before = files()
    assert before and loader.mark() is None
    loader.apply(lines.where((year == "2024") & (F.col("loaded_at") > F.lit(dt.datetime(2024, 2, 1)))), "b")
    assert files() == before


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a int, b int"), lambda df: df.checkpoint())
    roots = {row["node"]: row["root"] for row in found.collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
