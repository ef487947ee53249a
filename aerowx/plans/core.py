"""The main airport weather jobs: stations, decoding, cleaning, hourly and daily tables.

Each job takes a Spark session and the folder holding the input tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import timecols as tc
from aerowx.operators import clean as cl
from aerowx.operators import decode
from aerowx.operators import localtime as lt
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.sources.tables import Tables


def destination_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations serving the airports of interest, each with the zone of its position."""
    t = Tables(spark, data_dir)
    return st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)


def decode_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed fields and the optional precipitation and sky-cover codes of every full line."""
    return decode.decode_archive_lines(Tables(spark, data_dir).archive_lines)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot become a clean report, with its first failed check."""
    return decode.rejected_lines(Tables(spark, data_dir).archive_lines)


def _stations_and_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    stations = st.destination_stations(
        t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes
    )
    return stations, t.archive_lines


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, scaled, distinct reports per airport, one station per airport and year."""
    stations, lines = _stations_and_lines(spark, data_dir)
    return cl.clean_observations(lines, stations)


def clean_observations_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_observations, but every station of a shared airport code contributes."""
    stations, lines = _stations_and_lines(spark, data_dir)
    return cl.clean_observations(lines, stations, shared_icao="merge")


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per airport and UTC hour; one missing value makes that mean missing."""
    return sm.hourly_means(clean_observations(spark, data_dir))


def hourly_weather_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per airport and UTC hour over the non-missing values."""
    return sm.hourly_means(clean_observations(spark, data_dir), skip_nulls=True)


def hourly_weather_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means with zone, fixed-date daylight flag, offset and local wall time."""
    stations, lines = _stations_and_lines(spark, data_dir)
    hourly = sm.hourly_means(cl.clean_observations(lines, stations))
    t = Tables(spark, data_dir)
    return lt.hourly_local_fixed(hourly, st.zone_pairs(stations), t.zone_offsets)


def hourly_weather_local_iana(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means with local wall time, daylight flag and offset from the zone rules."""
    stations, lines = _stations_and_lines(spark, data_dir)
    hourly = sm.hourly_means(cl.clean_observations(lines, stations))
    return lt.hourly_local_iana(hourly, st.zone_pairs(stations))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes per airport and local day, with fixed daylight dates.

    Compatible with the legacy daily table: groups are formed per station and file year, so one
    (date, icao) can appear several times, and rows of zones without a daylight offset are
    dropped from March to November.
    """
    stations, lines = _stations_and_lines(spark, data_dir)
    return daily_from(cl.all_station_rows(lines, stations), stations, Tables(spark, data_dir).zone_offsets)


def daily_from(rows: DataFrame, stations: DataFrame, zone_offsets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily extremes per station, file year and local day, from valid rows of the selected stations."""
    pairs = st.zone_pairs(stations).filter(F.col("timezone").isNotNull())
    offsets = lt.offsets_by_flag(zone_offsets).withColumnRenamed("tz_name", "timezone")
    local = (
        rows.withColumn("is_dst", tc.fixed_dst_flag(F.col("date")))
        .join(pairs, "icao", "inner")
        .join(offsets, ["timezone", "is_dst"], "inner")
        .withColumn(
            "date",
            F.to_date(
                tc.shift_hours(tc.utc_timestamp(F.col("date"), F.col("time")), F.col("utc_offset_h"))
            ),
        )
    )
    return sm.daily_min_max(local, ["usaf", "wban", "year", "date", "icao"], keep)


def daily_weather_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes per airport and true local calendar day, one row per (date, icao)."""
    stations, lines = _stations_and_lines(spark, data_dir)
    return daily_merged_from(cl.all_station_rows(lines, stations), stations)


def daily_merged_from(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily extremes by IANA local day from clean rows of the selected stations, repeated or not."""
    zones = stations.select("usaf", "wban", "timezone").filter(F.col("timezone").isNotNull())
    local = rows.join(zones, ["usaf", "wban"], "inner").withColumn(
        "date",
        F.to_date(tc.utc_to_local(tc.utc_timestamp(F.col("date"), F.col("time")), F.col("timezone"))),
    )
    return sm.daily_min_max(local, ["date", "icao"])


def zone_offset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and daylight UTC offsets of every zone of the zone map in 2023 and 2024."""
    return lt.zone_offset_table(Tables(spark, data_dir).zone_boxes)


__all__ = [
    "destination_stations",
    "decode_archive_lines",
    "rejected_lines",
    "clean_observations",
    "clean_observations_pooled",
    "hourly_weather",
    "hourly_weather_lenient",
    "hourly_weather_local",
    "hourly_weather_local_iana",
    "daily_weather",
    "daily_weather_merged",
    "zone_offset_table",
    "schemas",
]
