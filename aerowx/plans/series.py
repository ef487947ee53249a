"""Time-series jobs over clean reports and hourly means: gaps, grids, runs and as-of lookups.

Report-level jobs never window over a whole airport, since one busy airport may hold a
large share of all reports. They either aggregate (latest report, as-of matches), or
window within one airport-day and carry a short halo of the previous day's last hours
(spikes), or reduce each day to its first and last report before looking across days
(gaps). Hourly-level windows over an airport are bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import timecols as tc
from aerowx.plans import core


def _obs_time(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_time", tc.utc_timestamp(F.col("date"), F.col("time")))


def epoch_hours(ts: Column) -> Column:
    """Whole hours since 1970-01-01 of an NTZ timestamp."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def epoch_minutes(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 of an NTZ timestamp."""
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def latest_observation_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent clean report of each airport (current conditions)."""
    return latest_per_airport(core.clean_observations(spark, data_dir))


def latest_per_airport(clean: DataFrame) -> DataFrame:
    """Row with the greatest UTC time per icao; ties to the greatest measures in column order.

    A struct maximum compares field by field with nulls lowest, which is exactly the tie rule,
    and aggregates map-side: no window over a whole airport.
    """
    df = _obs_time(clean)
    best = F.max(F.struct("obs_time", *schemas.CLEAN_MEASURES)).alias("_b")
    return df.groupBy("icao").agg(best).select(
        "icao", "_b.obs_time", *[F.col(f"_b.{m}").alias(m) for m in schemas.CLEAN_MEASURES]
    )


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent periods of more than three hours between consecutive reports of an airport."""
    ts = _obs_time(core.clean_observations(spark, data_dir)).select(
        "icao", F.col("date").alias("_day"), "obs_time"
    ).distinct()
    return gaps_over(ts, 180)


def gaps_over(ts: DataFrame, minutes: int) -> DataFrame:
    """Consecutive distinct times per icao more than ``minutes`` apart.

    Gaps inside a day come from a window partitioned by (icao, day); gaps that cross days
    come from each day's first and last time, a table of one row per airport-day.
    """
    w_day = Window.partitionBy("icao", "_day").orderBy("obs_time")
    within = ts.withColumn("_prev", F.lag("obs_time").over(w_day)).filter(F.col("_prev").isNotNull())
    days = ts.groupBy("icao", "_day").agg(F.min("obs_time").alias("_first"), F.max("obs_time").alias("_last"))
    w_icao = Window.partitionBy("icao").orderBy("_day")
    across = days.withColumn("_prev", F.lag("_last").over(w_icao)).filter(F.col("_prev").isNotNull())
    pairs = within.select("icao", F.col("_prev").alias("gap_start"), F.col("obs_time").alias("gap_end")).unionByName(
        across.select("icao", F.col("_prev").alias("gap_start"), F.col("_first").alias("gap_end"))
    )
    hours = tc.seconds_between(F.col("gap_start"), F.col("gap_end")) / 3600.0
    return pairs.withColumn("gap_hours", hours).filter(F.col("gap_hours") * 60 > minutes)


def _hourly_with_start(h: DataFrame) -> DataFrame:
    return h.withColumn(
        "hour_start", tc.hour_timestamp(F.col("date"), F.substring("time_utc", 1, 2).try_cast("int"))
    )


def complete_hours(h: DataFrame) -> DataFrame:
    """Every whole UTC hour per icao from its first to its last row of ``h``, with ``has_data``.

    Each row also stands for the empty hours up to the next one, where its other columns are
    null; so the hours need no join with a grid.
    """
    following = F.lead("hour_start").over(Window.partitionBy("icao").orderBy("hour_start"))
    last_empty = F.coalesce(F.timestamp_add("HOUR", F.lit(-1), F.col("_next")), F.col("hour_start"))
    hours = h.withColumn("_next", following).withColumn(
        "_hour", F.explode(F.sequence("hour_start", last_empty, F.expr("INTERVAL 1 HOUR")))
    )
    has_data = F.col("_hour") == F.col("hour_start")
    values = [c for c in h.columns if c not in ("icao", "hour_start")]
    return hours.select(
        "icao",
        F.col("_hour").alias("hour_start"),
        has_data.alias("has_data"),
        *[F.when(has_data, F.col(c)).alias(c) for c in values],
    )


def hourly_grid_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full UTC hour grid per airport, marking hours without an hourly row."""
    hourly = _hourly_with_start(core.hourly_weather(spark, data_dir))
    return complete_hours(hourly.select("icao", "hour_start", "temperature_c"))


def gap_filled_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature per airport with gaps of up to 3 hours on either side interpolated."""
    hourly = _hourly_with_start(core.hourly_weather_lenient(spark, data_dir))
    g = complete_hours(hourly.select("icao", "hour_start", "temperature_c")).withColumn(
        "_h", epoch_hours(F.col("hour_start"))
    )
    known = F.when(F.col("temperature_c").isNotNull(), F.struct(F.col("_h").alias("h"), F.col("temperature_c").alias("t")))
    g = g.withColumn("_k", known)
    before = Window.partitionBy("icao").orderBy("_h").rangeBetween(-3, -1)
    after = Window.partitionBy("icao").orderBy("_h").rangeBetween(1, 3)
    g = g.withColumns(
        {"_prev": F.last("_k", ignorenulls=True).over(before), "_next": F.first("_k", ignorenulls=True).over(after)}
    )
    can_fill = (
        F.col("temperature_c").isNull()
        & F.col("_prev").isNotNull()
        & F.col("_next").isNotNull()
        & ((F.col("_next.h") - F.col("_prev.h")) <= 4)
    )
    frac = (F.col("_h") - F.col("_prev.h")) / (F.col("_next.h") - F.col("_prev.h"))
    interp = F.col("_prev.t") + (F.col("_next.t") - F.col("_prev.t")) * frac
    return g.select(
        "icao",
        "hour_start",
        F.when(F.col("temperature_c").isNotNull(), F.col("temperature_c"))
        .when(can_fill, interp)
        .alias("temperature_c"),
        F.coalesce(can_fill, F.lit(False)).alias("filled"),
    )


def rolling_24h_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature per airport at every hourly row."""
    h = _hourly_with_start(core.hourly_weather_lenient(spark, data_dir)).withColumn(
        "_h", epoch_hours(F.col("hour_start"))
    )
    w = Window.partitionBy("icao").orderBy("_h").rangeBetween(-23, 0)
    return h.select(
        "icao",
        "hour_start",
        F.avg("temperature_c").over(w).alias("mean_24h"),
        F.count("temperature_c").over(w).alias("n_24h"),
    )


def temperature_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose temperature jumps more than 8 °C from the previous report within 2 hours."""
    c = _obs_time(core.clean_observations(spark, data_dir))
    # Times without a temperature are dropped by their mean: a filter on the reports would reach
    # only one of the two readers of the clean rows, and the archive would be decoded for each.
    per_time = c.groupBy("icao", "obs_time").agg(F.avg("temperature").alias("temperature")).filter(
        F.col("temperature").isNotNull()
    )
    return previous_within(per_time, "temperature", 120).filter(
        F.abs(F.col("temperature") - F.col("previous")) > 8
    ).select("icao", "obs_time", "temperature", "previous", (F.col("temperature") - F.col("previous")).alias("delta"))


def previous_within(df: DataFrame, value: str, minutes: int) -> DataFrame:
    """Adds ``previous``: the value at the previous time of the same icao, if within ``minutes``.

    Windows run per (icao, day). A row of a day's last ``minutes`` (at most a day) is also sent to
    the next day, which is all the lookback the rule needs, so no task holds a whole airport.
    """
    day = F.to_date("obs_time")
    late = F.col("obs_time") >= F.timestamp_add("MINUTE", F.lit(-minutes), F.date_add(day, 1).cast("timestamp_ntz"))
    days = df.withColumn("_day", F.explode(F.when(late, F.array(day, F.date_add(day, 1))).otherwise(F.array(day))))
    w = Window.partitionBy("icao", "_day").orderBy("obs_time")
    out = days.withColumns({"_pt": F.lag("obs_time").over(w), "previous": F.lag(value).over(w)})
    within = F.col("_pt").isNotNull() & (
        tc.minutes_between_exact(F.col("_pt"), F.col("obs_time")) <= minutes
    )
    return out.filter((F.col("_day") == day) & within).drop("_day", "_pt")


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of six or more consecutive hours with exactly the same temperature."""
    h = _hourly_with_start(core.hourly_weather_lenient(spark, data_dir)).filter(
        F.col("temperature_c").isNotNull()
    ).withColumn("_h", epoch_hours(F.col("hour_start")))
    w = Window.partitionBy("icao").orderBy("_h")
    prev_h = F.lag("_h").over(w)
    prev_t = F.lag("temperature_c").over(w)
    starts = h.withColumn(
        "_new", F.when((prev_h == F.col("_h") - 1) & (prev_t == F.col("temperature_c")), 0).otherwise(1)
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("icao", "_run").agg(
        F.min("hour_start").alias("run_start"),
        F.max("hour_start").alias("run_end"),
        F.count(F.lit(1)).alias("n_hours"),
        F.first("temperature_c").alias("value"),
    )
    return runs.filter(F.col("n_hours") >= 6).select("icao", "run_start", "run_end", "n_hours", "value")


def pressure_tendency_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour change of mean sea-level pressure per airport-hour."""
    h = _hourly_with_start(core.hourly_weather_lenient(spark, data_dir))
    three_before = Window.partitionBy("icao").orderBy(epoch_hours(F.col("hour_start"))).rangeBetween(-3, -3)
    tendency = F.col("air_pressure_") - F.first("air_pressure_").over(three_before)
    return (
        h.select("icao", "hour_start", tendency.alias("tendency_hpa"))
        .filter(F.col("tendency_hpa").isNotNull())
        .withColumn("falling_fast", F.col("tendency_hpa") <= -3)
    )


def asof_weather_half_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather in effect at every half hour per airport: latest report at most 2 hours before."""
    return asof_half_hourly(core.clean_observations(spark, data_dir), 120)


def asof_half_hourly(clean: DataFrame, tolerance_min: int) -> DataFrame:
    """As-of lookup on a half-hour grid, written as an aggregation.

    A report at time r can only answer the probes in [r, r + tolerance], at most
    tolerance/30 + 1 of them; each report is sent to those probes and each probe keeps the
    greatest (time, temperature, visibility). Probes with no candidate get nulls.
    """
    df = _obs_time(clean).select("icao", "obs_time", "temperature", "visibility_distance")
    m = epoch_minutes(F.col("obs_time"))
    first_slot = F.ceil(m / F.lit(30.0)).cast("bigint")
    last_slot = F.floor((m + tolerance_min) / F.lit(30.0)).cast("bigint")
    cand = df.select(
        "icao",
        F.explode(F.sequence(first_slot, last_slot)).alias("_slot"),
        F.struct("obs_time", "temperature", "visibility_distance").alias("_r"),
    )
    best = cand.groupBy("icao", "_slot").agg(F.max("_r").alias("_r"))
    span = df.groupBy("icao").agg(F.min("obs_time").alias("_lo"), F.max("obs_time").alias("_hi"))
    slots = span.select(
        "icao",
        F.explode(
            F.sequence(
                F.ceil(epoch_minutes(F.col("_lo")) / F.lit(30.0)).cast("bigint"),
                F.floor(epoch_minutes(F.col("_hi")) / F.lit(30.0)).cast("bigint"),
            )
        ).alias("_slot"),
    )
    probe = F.timestamp_add(
        "MINUTE", F.col("_slot") * 30, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    return slots.join(best, ["icao", "_slot"], "left").select(
        "icao",
        probe.alias("probe"),
        F.col("_r.obs_time").alias("report_time"),
        F.col("_r.temperature").alias("temperature"),
        F.col("_r.visibility_distance").alias("visibility_distance"),
    )


ALIKE_BY = ["min_temperature", "max_temperature", "max_wind_speed", "min_ceiling_height", "min_visibility_distance"]
"""Daily measures that make two days alike."""


SIMILAR_DAYS = 3
DAYS_AT_A_TIME = 256


def nearest_days(days: pd.DataFrame) -> pd.DataFrame:
    """The most similar other days of each day of one airport, nearest first, then earliest."""
    days = days.sort_values("date", ignore_index=True)
    values = days[ALIKE_BY].to_numpy(float)
    values = values[:, np.ptp(values, axis=0) > 0]
    values = values / values.std(axis=0)
    found = []
    for start in range(0, len(days), DAYS_AT_A_TIME):
        some = np.arange(start, min(start + DAYS_AT_A_TIME, len(days)))
        squares = sum((values[some, None, i] - values[None, :, i]) ** 2 for i in range(values.shape[1]))
        distance = np.round(np.sqrt(np.broadcast_to(squares, (len(some), len(days)))), 6)
        distance[some - start, some] = np.inf
        for rank in range(1, min(SIMILAR_DAYS, len(days) - 1) + 1):
            best = distance.argmin(axis=1)  # the first of equals is the earliest day
            found.append(
                pd.DataFrame(
                    {
                        "icao": days["icao"].to_numpy()[some],
                        "date": days["date"].to_numpy()[some],
                        "rank": rank,
                        "similar_date": days["date"].to_numpy()[best],
                        "distance": distance[some - start, best],
                    }
                )
            )
            distance[some - start, best] = np.inf
    return pd.concat(found) if found else pd.DataFrame(columns=["icao", "date", "rank", "similar_date", "distance"])


def similar_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three other days of the same airport with the most similar weather, for each day.

    An airport's days are compared in one task, in blocks: the calendar bounds their number.
    """
    days = core.daily_weather_merged(spark, data_dir).select("icao", "date", *ALIKE_BY).dropna()
    return days.groupBy("icao").applyInPandas(
        nearest_days, "icao string, date date, rank int, similar_date date, distance double"
    )
