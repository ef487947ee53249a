"""Declared schemas, the measure table and the fixed constants of the weather jobs.

Every input is read with a declared schema: type inference would read the report
time ``0053`` as the number 53 and drop the identifiers' leading zeros.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

ARCHIVE_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ARCHIVE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

STATION_CATALOG = T.StructType(
    [
        T.StructField("usaf", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("ctry", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elev_m", T.DoubleType()),
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
    ]
)

AIRPORT_CODES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_ft", T.IntegerType()),
        T.StructField("airport_type", T.StringType()),
    ]
)

AIRPORT_LIST = T.StructType(
    [
        T.StructField("airport_code", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

ZONE_OFFSETS = T.StructType(
    [
        T.StructField("tz_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("is_dst", T.BooleanType()),
        T.StructField("utc_offset_h", T.DoubleType()),
    ]
)

ZONE_BOXES = T.StructType(
    [
        T.StructField("tz_name", T.StringType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "archive_lines": ARCHIVE_LINES,
    "archive_files": ARCHIVE_FILES,
    "station_catalog": STATION_CATALOG,
    "airport_codes": AIRPORT_CODES,
    "airport_list": AIRPORT_LIST,
    "zone_offsets": ZONE_OFFSETS,
    "zone_boxes": ZONE_BOXES,
}


@dataclass(frozen=True)
class Measure:
    """One weather measure: its raw field, clean name, scale, sentinel and output names."""

    raw: str
    clean: str
    divisor: int
    sentinel: int
    hourly: str
    daily: str


# The eight measures kept in the clean table, in output order: raw field, clean column,
# divisor, raw missing-value sentinel, hourly mean column, daily min_/max_ suffix.
MEASURES: tuple[Measure, ...] = (
    Measure("temperature", "temperature", 10, 9999, "temperature_c", "temperature"),
    Measure("temperature_dewpoint", "temperature_dewpoint", 10, 9999, "dewpoint_c", "dewpoint"),
    Measure("wind_speed", "wind_speed", 10, 9999, "wind_speed_ms", "wind_speed"),
    Measure("ceiling_height", "ceiling_height", 10, 99999, "ceiling_height_m", "ceiling_height"),
    Measure(
        "visibility_distance", "visibility_distance", 10, 999999, "visibility_m", "visibility_distance"
    ),
    Measure("air_pressure", "air_pressure", 10, 99999, "air_pressure_", "air_pressure"),
    Measure("AA1_depth", "precip_mm", 10, 9999, "precip_mm", "precip_mm"),
    Measure("GA1_coverage_code", "sky_cover_percent", 1, 99, "sky_cover_percent", "sky_cover_percent"),
)

# Wind direction is cleaned (sentinel 999, unscaled) but is not part of the clean table.
WIND_DIRECTION_SENTINEL = 999

CLEAN_MEASURES = [m.clean for m in MEASURES]
HOURLY_MEASURES = [m.hourly for m in MEASURES]

# Fixed-width layout of an archive record: field name, 1-based start, length.
FIXED_FIELDS: tuple[tuple[str, int, int], ...] = (
    ("usaf_station", 5, 6),
    ("wban_station", 11, 5),
    ("date", 16, 8),
    ("time", 24, 4),
    ("latitude", 29, 6),
    ("longitude", 35, 7),
    ("elevation", 47, 5),
    ("wind_direction", 61, 3),
    ("wind_speed", 66, 4),
    ("ceiling_height", 71, 5),
    ("visibility_distance", 79, 6),
    ("temperature", 88, 5),
    ("temperature_dewpoint", 94, 5),
    ("air_pressure", 100, 5),
)
FIXED_PART_LENGTH = 105
REPORT_TYPE_FIELD = (42, 5)

# Years the jobs load by default.
DEFAULT_YEARS: tuple[int, ...] = (2023, 2024)

# Fixed daylight-saving date ranges (US rules for 2023 and 2024), applied to the UTC date
# of every zone in "fixed_ranges" mode; both ends are included.
DST_RANGES: tuple[tuple[dt.date, dt.date], ...] = (
    (dt.date(2023, 3, 12), dt.date(2023, 11, 5)),
    (dt.date(2024, 3, 10), dt.date(2024, 11, 3)),
)

# Placeholder station identifiers in the catalogue.
PLACEHOLDER_USAF = "999999"
PLACEHOLDER_WBAN = "99999"

# Mean Earth radius used for every great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0088

CLEAN_COLUMNS = ["date", "time", "icao", "year", *CLEAN_MEASURES]
HOURLY_COLUMNS = ["date", "icao", "time_utc", *HOURLY_MEASURES]
DAILY_COLUMNS = ["date", "icao"] + [
    f"{p}_{m.daily}" for m in MEASURES for p in ("min", "max")
]
DECODED_COLUMNS = [
    "source_file",
    "line_no",
    "file_year",
    *[name for name, _, _ in FIXED_FIELDS],
    "AA1_depth",
    "GA1_coverage_code",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("year", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in CLEAN_MEASURES],
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("icao", T.StringType()),
        T.StructField("time_utc", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in HOURLY_MEASURES],
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("icao", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in DAILY_COLUMNS[2:]],
    ]
)
