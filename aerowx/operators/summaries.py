"""Hourly means and daily extremes of the clean observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.functions import rounding


def hourly_means(clean: DataFrame, skip_nulls: bool = False, complete: Sequence[str] = ()) -> DataFrame:
    """Mean of each measure per (date, icao, UTC hour), rounded to 2 decimals, halves to even.

    By default one missing value makes that hour's mean missing, as in the legacy tables;
    ``skip_nulls=True`` averages the non-missing values instead. For each hourly measure in
    ``complete`` a column ``<measure>_complete`` tells whether no report of the hour lacked it, so
    that one table serves readers of both kinds of mean. Only sums and counts are aggregated, so Spark combines partial aggregates map-side before the one shuffle.
    """
    keyed = clean.withColumn("_hour", fx.hour_of(F.col("time")))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for m in schemas.MEASURES:
        aggs.append(F.sum(rounding.tenths(F.col(m.clean))).alias(f"_s_{m.clean}"))
        aggs.append(F.count(m.clean).alias(f"_c_{m.clean}"))
    grouped = keyed.groupBy("date", "icao", "_hour").agg(*aggs)
    out = [F.col("date"), F.col("icao"), fx.hour_label(F.col("_hour")).alias("time_utc")]
    for m in schemas.MEASURES:
        mean = rounding.mean_2dp_half_even(F.col(f"_s_{m.clean}"), F.col(f"_c_{m.clean}"))
        if not skip_nulls:
            mean = F.when(F.col(f"_c_{m.clean}") == F.col("_n"), mean)
        out.append(mean.alias(m.hourly))
        if m.hourly in complete:
            out.append((F.col(f"_c_{m.clean}") == F.col("_n")).alias(f"{m.hourly}_complete"))
    return grouped.select(*out)


def daily_min_max(rows: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Min and max of each measure per group, skipping missing values; null when all are.

    Output is ``date, icao`` then the min_/max_ pairs; of the other grouping keys only those in
    ``keep`` follow.
    """
    aggs = []
    for m in schemas.MEASURES:
        aggs.append(F.min(m.clean).alias(f"min_{m.daily}"))
        aggs.append(F.max(m.clean).alias(f"max_{m.daily}"))
    return rows.groupBy(*keys).agg(*aggs).select(*schemas.DAILY_COLUMNS, *keep)
