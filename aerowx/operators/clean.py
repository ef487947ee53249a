"""Typed, scaled and deduplicated observations of the selected stations.

The clean table keeps one station per airport and year, as the per-airport-year files of
the legacy per-airport-year files did (a later station's file replaced an earlier one's): for each
(icao, year) only the station with the greatest (usaf, wban) that has any valid line that
year is kept. ``shared_icao="merge"`` keeps them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.operators import decode, stations as st


def clean_measure(field: Column, m: schemas.Measure) -> Column:
    """A measure field as a number: null when not an integer or equal to its sentinel, then scaled."""
    raw = F.nullif(fx.signed_int(field), F.lit(m.sentinel).cast("bigint"))
    return (raw / F.lit(m.divisor)).cast("double")


def measure_columns() -> dict[str, Column]:
    return {m.clean: clean_measure(F.col(m.raw), m) for m in schemas.MEASURES}


def ensure_optional_fields(df: DataFrame) -> DataFrame:
    """Adds the precipitation and sky-cover fields as missing when a decoded input lacks them."""
    absent = {
        c: F.lit(None).cast("string")
        for c in ("AA1_depth", "GA1_coverage_code")
        if c not in df.columns
    }
    return df.withColumns(absent) if absent else df


def station_lines(
    lines: DataFrame, stations: DataFrame, years: Sequence[int] = schemas.DEFAULT_YEARS
) -> DataFrame:
    """Parsed archive rows of the selected stations' files for the requested years.

    The station and year come from the file name; joining on them before the per-line
    deduplication lets the join run map-side on the raw rows (the selected station-years
    are a dimension) and cuts the shuffle to the wanted files.
    """
    units = st.station_years(stations.select("usaf", "wban", "icao"), years).select(
        F.col("usaf").alias("file_usaf"),
        F.col("wban").alias("file_wban"),
        F.col("year").alias("file_year"),
        "icao",
    )
    parsed = ensure_optional_fields(decode.parse_lines(lines))
    return parsed.join(units, ["file_usaf", "file_wban", "file_year"], "inner")


def clean_rows(station_rows: DataFrame, *extra: Column) -> DataFrame:
    """Valid lines of selected stations as typed, scaled rows; retried copies still repeat.

    ``extra`` columns of the parsed lines are carried along.
    """
    valid = station_rows.filter(F.col("clean_ok"))
    return valid.select(
        "source_file",
        "line_no",
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        F.col("obs_date").alias("date"),
        "time",
        "icao",
        F.col("file_year").alias("year"),
        *[v.alias(k) for k, v in measure_columns().items()],
        *extra,
    )


def keep_last_station(rows: DataFrame) -> DataFrame:
    """Rows of the last station (greatest usaf, wban) of each (icao, year) that has rows.

    The kept-station table has one row per airport-year: it can never hold more rows than
    the selected stations times the years loaded, a size fixed by the station list and not
    by the archive. It is therefore broadcast, and the filter runs map-side.
    """
    kept = st.last_station_per_icao_year(rows).select(
        "icao", "year", F.col("usaf").alias("_kept_usaf"), F.col("wban").alias("_kept_wban")
    )
    # An inner join on (icao, year) and a filter, rather than a semi join on all four keys:
    # the optimizer would push a semi join below a preceding distinct, so the kept-station
    # table and the rows would each scan and decode the archive. Joined above the distinct,
    # both read the same shuffle output.
    joined = rows.join(F.broadcast(kept), ["icao", "year"], "inner")
    return joined.filter(
        (F.col("usaf") == F.col("_kept_usaf")) & (F.col("wban") == F.col("_kept_wban"))
    ).drop("_kept_usaf", "_kept_wban")


def clean_observations(
    lines: DataFrame,
    stations: DataFrame,
    years: Sequence[int] = schemas.DEFAULT_YEARS,
    shared_icao: str = "last",
) -> DataFrame:
    """One row per distinct (date, time, icao, year, eight measures) of the selected stations.

    With ``shared_icao="last"`` the rows are first made distinct per station; the kept
    station of each airport-year is then chosen from that same shuffled result (Spark reuses
    the exchange), so the archive is scanned once and shuffled once. Within one airport-year
    the kept rows all come from one station, so they stay distinct without the station ids.
    """
    rows = clean_rows(station_lines(lines, stations, years))
    if shared_icao == "merge":
        return rows.select(*schemas.CLEAN_COLUMNS).distinct()
    if shared_icao != "last":
        raise ValueError(f"shared_icao must be 'last' or 'merge', not {shared_icao!r}")
    return keep_last_station(_per_station(rows)).select(*schemas.CLEAN_COLUMNS)


def _per_station(rows: DataFrame) -> DataFrame:
    return rows.select("usaf", "wban", *schemas.CLEAN_COLUMNS).distinct()


def station_reports(
    lines: DataFrame, stations: DataFrame, years: Sequence[int] = schemas.DEFAULT_YEARS
) -> DataFrame:
    """Distinct clean reports of every selected station, before one is kept per airport and year."""
    return _per_station(clean_rows(station_lines(lines, stations, years)))


def all_station_rows(
    lines: DataFrame, stations: DataFrame, years: Sequence[int] = schemas.DEFAULT_YEARS
) -> DataFrame:
    """Clean rows of every selected station with repeats kept, for the daily extremes.

    Repeats cannot change a minimum or maximum, so no per-line deduplication shuffle is
    needed here: the daily aggregate is the only shuffle.
    """
    valid = station_lines(lines, stations, years).filter(F.col("clean_ok"))
    return valid.select(
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        F.col("file_year").alias("year"),
        F.col("obs_date").alias("date"),
        "time",
        "icao",
        *[v.alias(k) for k, v in measure_columns().items()],
    )
