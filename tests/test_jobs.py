"""Job-level properties over the test tables, including the odd copy with nulls and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerowx.plans.catalog import JOBS
from aerowx.plans import core
from frames import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_runs_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    assert len(set(df.columns)) == len(df.columns) > 0
    assert list(df.toPandas().columns) == df.columns


def test_daily_min_never_exceeds_max_and_merged_keys_unique(spark, sf001):
    d = core.daily_weather_merged(spark, sf001)
    for m in ("temperature", "dewpoint", "wind_speed", "air_pressure"):
        assert d.filter(F.col(f"min_{m}") > F.col(f"max_{m}")).count() == 0
    assert d.count() == d.select("date", "icao").distinct().count()


def test_hourly_independent_of_partitioning(spark, sf001):
    a = core.hourly_weather(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = core.hourly_weather(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(a, b)


def test_station_files_round_trip_equals_hourly(spark, sf001):
    assert_same_rows(JOBS["hourly_from_station_files"](spark, sf001).toPandas(), core.hourly_weather(spark, sf001).toPandas())


def test_incremental_load_equals_batch(spark, sf001):
    assert_same_rows(JOBS["incremental_clean_load"](spark, sf001).toPandas(), core.clean_observations(spark, sf001).toPandas())


@pytest.mark.parametrize(
    "stream,batch",
    [
        ("stream_ingest_archive", "decode_archive_lines"),
        ("stream_daily_extremes", "daily_weather_merged"),
        ("stream_hourly_weather", "hourly_weather_lenient"),
        ("stream_current_conditions", "latest_observation_per_airport"),
    ],
)
def test_stream_equals_batch(spark, sf001, stream, batch):
    assert_same_rows(JOBS[stream](spark, sf001).toPandas(), JOBS[batch](spark, sf001).toPandas())
