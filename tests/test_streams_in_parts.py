"""Streams that read their lines in several parts, stop and go on, against results computed at once."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.operators import clean as cl
from aerowx.operators import summaries as sm
from aerowx.plans import core
from aerowx.sources.tables import Tables
from aerowx.streaming import jobs
from frames import assert_same_rows


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return Tables(spark, sf001).archive_lines


def sharing(stations):
    """All selected stations under one icao, so that several report for it in one hour."""
    return stations.withColumn("icao", F.lit("SAME"))


def hours_without_late_lines(spark, lines, stations) -> pd.DataFrame:
    """Late lines found line by line, then the means of each hour's greatest station."""
    valid = cl.clean_rows(cl.station_lines(lines, stations), F.col("loaded_at"), F.col("obs_time"))
    seen = valid.select("loaded_at", "obs_time").toPandas()
    newest = seen.groupby("loaded_at")["obs_time"].max().sort_index().cummax().shift(1)
    marks = spark.createDataFrame(
        [(t.to_pydatetime(), None if pd.isna(m) else m.to_pydatetime()) for t, m in newest.items()], "loaded_at timestamp_ntz, m timestamp_ntz"
    )
    behind = F.timestamp_diff("MINUTE", F.col("obs_time"), F.col("m")) > 180
    on_time = valid.join(marks, "loaded_at").filter(~F.coalesce(behind, F.lit(False)))
    best = Window.partitionBy("icao", "date", F.substring("time", 1, 2)).orderBy(F.desc("usaf"), F.desc("wban"))
    kept = on_time.withColumn("rank", F.rank().over(best)).filter("rank = 1").select(*schemas.CLEAN_COLUMNS).distinct()
    return sm.hourly_means(kept, skip_nulls=True).toPandas()


@pytest.mark.parametrize("shared", [False, True])
def test_hours_are_final_once_written(spark, sf001, lines, tmp_path, shared):
    stations = core.destination_stations(spark, sf001)
    stations = sharing(stations) if shared else stations
    cuts = lines.agg(F.percentile_approx("loaded_at", [0.3, 0.31, 0.7])).first()[0]
    table, root = f"{tmp_path}/archive_lines.parquet", f"{tmp_path}/work"
    low, published = None, []
    for high in [*cuts, None]:
        part = lines if low is None else lines.filter(F.col("loaded_at") > F.lit(low))
        part = part if high is None else part.filter(F.col("loaded_at") <= F.lit(high))
        part.coalesce(1).write.mode("append").parquet(table)
        hours = jobs.final_hours(spark, str(tmp_path), stations, root)
        published.append({tuple(r) for r in hours.final().fillna(-999.0).collect()})
        low = high
    assert all(earlier < later for earlier, later in zip(published, published[1:]))
    assert_same_rows(hours.so_far().toPandas(), hours_without_late_lines(spark, lines, stations))


def test_watermarked_hours_of_the_whole_archive(spark, sf001, lines):
    expected = hours_without_late_lines(spark, lines, core.destination_stations(spark, sf001))
    assert_same_rows(jobs.stream_hourly_weather_watermarked(spark, sf001).toPandas(), expected)


def test_silence_alerts_hold_when_older_loads_land_last(spark, lines, tmp_path):
    middle = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    table, root = f"{tmp_path}/archive_lines.parquet", f"{tmp_path}/work"
    lines.filter(F.col("loaded_at") > F.lit(middle)).coalesce(1).write.parquet(table)
    jobs.silence_alerts(spark, str(tmp_path), root)
    lines.filter(F.col("loaded_at") <= F.lit(middle)).coalesce(1).write.mode("append").parquet(table)
    got = jobs.silence_alerts(spark, str(tmp_path), root).toPandas()
    name = F.col("source_file")
    loads = lines.select(fx.file_usaf(name).alias("usaf"), fx.file_wban(name).alias("wban"), "loaded_at").toPandas()
    loads = loads.drop_duplicates().sort_values(["usaf", "wban", "loaded_at"])
    loads["silent_from"] = loads.groupby(["usaf", "wban"])["loaded_at"].shift(1)
    loads["silent_hours"] = (loads["loaded_at"] - loads["silent_from"]).dt.total_seconds() / 3600
    expected = loads[loads.silent_hours > 3].rename(columns={"loaded_at": "silent_to"})
    assert_same_rows(got, expected[["usaf", "wban", "silent_from", "silent_to", "silent_hours"]])
