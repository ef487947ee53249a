"""Jobs without reference SQL, checked against direct computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from aerowx.functions import fields as fx
from aerowx.functions.geo import haversine_km
from aerowx.operators import decode
from aerowx.plans.catalog import JOBS
from aerowx.plans import core
from aerowx.sources.tables import Tables
from frames import assert_same_rows


def _station(df):
    return df.withColumns(
        {"usaf": fx.file_usaf(F.col("source_file")), "wban": fx.file_wban(F.col("source_file"))}
    )


def test_approx_daily_stations_within_tolerance(spark, sf001):
    got = JOBS["approx_daily_reporting_stations"](spark, sf001).toPandas().set_index("date")
    parsed = decode.parse_lines(Tables(spark, sf001).archive_lines).filter(
        (F.col("length") >= 105) & F.col("obs_date").isNotNull()
    )
    exact = (
        parsed.groupBy(F.col("obs_date").alias("date"))
        .agg(F.count_distinct("file_usaf", "file_wban").alias("n"))
        .toPandas()
        .set_index("date")
    )
    assert set(got.index) == set(exact.index)
    err = (got["approx_stations"] - exact["n"]).abs() / exact["n"]
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.10).all()


def test_approx_distinct_reports_within_tolerance(spark, sf001):
    got = JOBS["approx_distinct_reports_per_station_year"](spark, sf001).toPandas()
    lines = Tables(spark, sf001).archive_lines
    exact = (
        lines.groupBy(
            fx.file_usaf(F.col("source_file")).alias("usaf"),
            fx.file_wban(F.col("source_file")).alias("wban"),
            fx.file_year(F.col("source_file")).alias("year"),
        )
        .agg(F.count(F.lit(1)).alias("n_exact"), F.count_distinct("record").alias("d"))
        .toPandas()
    )
    m = got.merge(exact, on=["usaf", "wban", "year"])
    assert len(m) == len(got) == len(exact)
    assert (m["n_rows"] == m["n_exact"]).all()
    err = (m["approx_distinct"] - m["d"]).abs() / m["d"]
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.10).all()


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    """``v`` is a value of the group whose 1-based rank is within 0.01 n of q n.

    For small groups no whole rank may lie that close (n = 11, q = 0.5), so the allowance
    is at least one rank.
    """
    values = np.sort(values)
    n = len(values)
    ranks = np.nonzero(values == v)[0] + 1
    return len(ranks) > 0 and any(abs(r - q * n) <= max(0.01 * n, 1.0) + 1e-9 for r in ranks)


def test_approx_median_lag_is_a_near_rank_value(spark, sf001):
    got = JOBS["approx_median_load_lag"](spark, sf001).toPandas()
    parsed = decode.parse_lines(Tables(spark, sf001).archive_lines).filter(F.col("clean_ok"))
    lines = decode.unique_lines(parsed.select("source_file", "line_no", "file_usaf", "file_wban", "obs_time", "loaded_at"))
    lags = lines.select(
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        (F.timestamp_diff("MICROSECOND", "obs_time", "loaded_at") / 6e7).alias("lag"),
    ).toPandas()
    for row in got.itertuples():
        v = lags[(lags.usaf == row.usaf) & (lags.wban == row.wban)]["lag"].to_numpy()
        assert row.n == len(v)
        assert _rank_ok(v, row.median_lag_min, 0.5) and _rank_ok(v, row.p99_lag_min, 0.99)


def test_approx_temperature_percentiles_are_near_rank_values(spark, sf001):
    got = JOBS["approx_monthly_temperature_percentiles"](spark, sf001).toPandas()
    clean = core.clean_observations(spark, sf001).filter(F.col("temperature").isNotNull())
    vals = clean.select("icao", F.trunc("date", "month").alias("month"), "temperature").toPandas()
    for row in got.itertuples():
        v = vals[(vals.icao == row.icao) & (vals.month == row.month)]["temperature"].to_numpy()
        assert row.n == len(v) and row.p05 <= row.p50 <= row.p95
        assert _rank_ok(v, row.p05, 0.05) and _rank_ok(v, row.p50, 0.5) and _rank_ok(v, row.p95, 0.95)


def test_station_identity_groups_match_union_find(spark, sf001):
    got = JOBS["station_identity_groups"](spark, sf001).toPandas()
    cat = Tables(spark, sf001).station_catalog.dropDuplicates(["usaf", "wban"]).toPandas()
    ids = [f"{u}-{w}" for u, w in zip(cat.usaf, cat.wban)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    rows = list(cat.itertuples())
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            ia, ib = f"{a.usaf}-{a.wban}", f"{b.usaf}-{b.wban}"
            same_code = (
                isinstance(a.icao, str) and a.icao.strip() != "" and a.icao == b.icao
            )
            near = False
            if not any(pd.isna(x) for x in (a.lat, a.lon, b.lat, b.lon)):
                p1, p2 = math.radians(a.lat), math.radians(b.lat)
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
                near = 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h))) <= 1.0
            if same_code or near:
                union(ia, ib)
    groups = {i: min(j for j in ids if find(j) == find(i)) for i in ids}
    sizes = {i: sum(1 for j in ids if find(j) == find(i)) for i in ids}
    expected = pd.DataFrame(
        [(i.split("-")[0], i.split("-")[1], groups[i], sizes[i]) for i in ids],
        columns=["usaf", "wban", "group_id", "group_size"],
    )
    assert_same_rows(got, expected)


def test_late_line_stream_equals_batch_filter(spark, sf001):
    got = JOBS["stream_late_line_quarantine"](spark, sf001)
    parsed = decode.parse_lines(Tables(spark, sf001).archive_lines).filter(F.col("clean_ok"))
    lag = F.timestamp_diff("MICROSECOND", "obs_time", "loaded_at") / 3.6e9
    expected = decode.unique_lines(
        parsed.select("source_file", "line_no", "obs_time", "loaded_at", lag.alias("lag_hours"))
    ).filter(F.col("lag_hours") > 6)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_loader_lag_stream_equals_batch_aggregate(spark, sf001):
    got = JOBS["stream_loader_lag_by_hour"](spark, sf001)
    parsed = decode.parse_lines(Tables(spark, sf001).archive_lines).filter(F.col("clean_ok"))
    lines = decode.unique_lines(parsed.select("source_file", "line_no", "obs_time", "loaded_at"))
    lag = F.timestamp_diff("MICROSECOND", "obs_time", "loaded_at") / 6e7
    expected = lines.groupBy(F.date_trunc("hour", "loaded_at").alias("load_hour")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg(lag).alias("mean_lag_min"), F.max(lag).alias("max_lag_min")
    )
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_silence_alert_stream_equals_sorted_gaps(spark, sf001):
    got = JOBS["stream_station_silence_alerts"](spark, sf001).toPandas()
    lines = _station(Tables(spark, sf001).archive_lines).select("usaf", "wban", "loaded_at").toPandas()
    out = []
    for (u, w), g in lines.groupby(["usaf", "wban"]):
        t = g["loaded_at"].sort_values().to_list()
        for a, b in zip(t, t[1:]):
            if (b - a).total_seconds() > 3 * 3600:
                out.append((u, w, a, b, (b - a).total_seconds() / 3600.0))
    expected = pd.DataFrame(out, columns=["usaf", "wban", "silent_from", "silent_to", "silent_hours"])
    assert_same_rows(got, expected)


def test_station_distance_uses_sphere_radius(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert abs(row.d - 2 * math.pi * 6371.0088 / 360) < 1e-6
