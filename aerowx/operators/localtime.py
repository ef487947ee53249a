"""UTC to local time: fixed-date daylight flags with an offset table, or real zone rules.

``tz_mode="fixed_ranges"`` matches the legacy tables: daylight saving follows the US
dates of 2023 and 2024 for every zone and is tested on the UTC date, and the offset comes
from an offset table keyed by (zone, flag). Zones without daylight saving have no
``is_dst = true`` offset, so their summer rows get no local time (hourly) or are dropped
(daily). ``tz_mode="iana"`` converts with the zone rules and is the choice for analysis.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import timecols as tc
from aerowx.schemas import DST_RANGES, HOURLY_MEASURES


def offsets_by_flag(zone_offsets: DataFrame) -> DataFrame:
    """One offset per (tz_name, is_dst)."""
    return zone_offsets.select("tz_name", "is_dst", "utc_offset_h").dropDuplicates(
        ["tz_name", "is_dst"]
    )


def hourly_local_fixed(
    hourly: DataFrame,
    pairs: DataFrame,
    zone_offsets: DataFrame,
    dst_ranges: Sequence[tuple[dt.date, dt.date]] = DST_RANGES,
) -> DataFrame:
    """Hourly rows with zone, fixed-date flag, offset and local wall time (left joins).

    Each hourly row joins every (icao, timezone) pair of its airport, or keeps a null zone.
    Both dimensions are small and Spark broadcasts them, so the hourly table is not shuffled.
    """
    offsets = offsets_by_flag(zone_offsets).withColumnRenamed("tz_name", "timezone")
    hour = F.substring("time_utc", 1, 2).try_cast("int")
    df = (
        hourly.withColumns(
            {
                "is_dst": tc.fixed_dst_flag(F.col("date"), dst_ranges),
                "utc_date_time": tc.hour_timestamp(F.col("date"), hour),
            }
        )
        .join(pairs, "icao", "left")
        .join(offsets, ["timezone", "is_dst"], "left")
        .withColumn("local_date_time", tc.shift_hours(F.col("utc_date_time"), F.col("utc_offset_h")))
    )
    return df.select(
        "local_date_time",
        "icao",
        *HOURLY_MEASURES,
        "is_dst",
        "timezone",
        "utc_offset_h",
        "utc_date_time",
    )


def hourly_local_iana(hourly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hourly rows with local wall time, daylight flag and offset from the zone rules."""
    hour = F.substring("time_utc", 1, 2).try_cast("int")
    df = hourly.withColumn("utc_date_time", tc.hour_timestamp(F.col("date"), hour)).join(
        pairs, "icao", "left"
    )
    df = with_iana_local(df, "utc_date_time", "timezone", pairs.select("timezone"))
    return df.select(
        "local_date_time",
        "icao",
        *HOURLY_MEASURES,
        "is_dst",
        "timezone",
        "utc_offset_h",
        "utc_date_time",
    )


def standard_offsets(zones: DataFrame, years: Sequence[int]) -> DataFrame:
    """Standard (smallest) UTC offset in minutes of each zone in each year.

    Sampled every two weeks at noon UTC, which no daylight-saving period can slip between. The table
    has one row per zone and year, so it is broadcast wherever it is joined.
    """
    first, last = min(years), max(years)
    days = F.explode(
        F.sequence(
            F.lit(dt.datetime(first, 1, 1, 12)).cast("timestamp_ntz"),
            F.lit(dt.datetime(last, 12, 31, 12)).cast("timestamp_ntz"),
            F.expr("INTERVAL 14 DAYS"),
        )
    )
    sampled = (
        zones.select(F.col("timezone").alias("_tz"))
        .filter(F.col("_tz").isNotNull())
        .distinct()
        .select("_tz", days.alias("_utc"))
    )
    return sampled.groupBy("_tz", F.year("_utc").alias("_year")).agg(
        F.min(tc.minutes_between(F.col("_utc"), tc.utc_to_local(F.col("_utc"), F.col("_tz")))).alias(
            "_std_min"
        )
    )


def with_iana_local(
    df: DataFrame,
    utc_col: str,
    zone_col: str,
    zones: DataFrame,
    years: Sequence[int] = range(1900, 2101),
) -> DataFrame:
    """Adds ``local_date_time``, ``utc_offset_h`` and ``is_dst`` from the IANA zone rules.

    ``is_dst`` is true when the offset at that instant exceeds the zone's standard offset
    in that year (see :func:`standard_offsets`; ``zones`` lists the zones that can occur).
    """
    local = tc.utc_to_local(F.col(utc_col), F.col(zone_col))
    std = standard_offsets(zones, years)
    joined = df.join(
        std,
        (F.col(zone_col) == std["_tz"]) & (F.year(F.col(utc_col)) == std["_year"]),
        "left",
    )
    offset_min = tc.minutes_between(F.col(utc_col), local)
    return joined.withColumns(
        {
            "local_date_time": local,
            "utc_offset_h": (offset_min / F.lit(60.0)).cast("double"),
            "is_dst": F.when(F.col(zone_col).isNotNull(), offset_min > F.col("_std_min")),
        }
    ).drop("_tz", "_year", "_std_min")


def zone_offset_table(
    zones: DataFrame, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Each zone's distinct UTC offsets in a period, from the zone rules.

    The smallest offset is the standard one (``is_dst`` false); any larger one is daylight
    time. Offsets are sampled at every hour of the period; the work grows with the number
    of zones and days, never with the observations.
    """
    hours = F.explode(
        F.sequence(
            F.lit(dt.datetime.combine(start, dt.time(0, 0))).cast("timestamp_ntz"),
            F.lit(dt.datetime.combine(end, dt.time(23, 0))).cast("timestamp_ntz"),
            F.expr("INTERVAL 1 HOUR"),
        )
    )
    sampled = zones.select("tz_name").distinct().select("tz_name", hours.alias("utc"))
    offsets = sampled.select(
        "tz_name",
        tc.minutes_between(F.col("utc"), tc.utc_to_local(F.col("utc"), F.col("tz_name"))).alias(
            "_min"
        ),
    ).distinct()
    smallest = offsets.groupBy("tz_name").agg(F.min("_min").alias("_std"))
    return offsets.join(smallest, "tz_name").select(
        "tz_name",
        (F.col("_min") > F.col("_std")).alias("is_dst"),
        (F.col("_min") / F.lit(60.0)).cast("double").alias("utc_offset_h"),
    )
