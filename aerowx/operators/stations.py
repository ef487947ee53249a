"""Choosing the weather stations that serve a list of airports, and their time zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.schemas import DEFAULT_YEARS, PLACEHOLDER_USAF, PLACEHOLDER_WBAN


def requested_codes(airport_list: DataFrame) -> DataFrame:
    """Airport codes of interest, blanks around them removed; null codes dropped.

    Repeated codes may remain: every use is a semi join, which never multiplies rows, so
    no de-duplicating shuffle is spent on them.
    """
    return airport_list.select(F.trim("airport_code").alias("code")).filter(F.col("code").isNotNull())


def matched_icao(airport_list: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Non-null ICAO codes of the airports of interest (semi join on the trimmed code).

    Both sides are projected first, so same-named columns of the two lists never clash. A
    code may repeat; callers use the result in semi joins.
    """
    codes = airport_codes.select(F.trim("code").alias("code"), "icao").filter(
        F.col("icao").isNotNull()
    )
    return codes.join(requested_codes(airport_list), "code", "left_semi").select("icao")


def usable_stations(catalog: DataFrame) -> DataFrame:
    """Catalogue rows whose ids are not placeholders; a null id excludes the row."""
    return catalog.filter(
        (F.col("usaf") != PLACEHOLDER_USAF) & (F.col("wban") != PLACEHOLDER_WBAN)
    )


def zone_cells(boxes: DataFrame) -> DataFrame:
    """Each zone box exploded to the whole-degree cells it touches.

    A box covers ``lat_min <= lat < lat_max`` and ``lon_min <= lon < lon_max``, so the cells
    run from ``floor(min)`` to ``ceil(max) - 1``. The cell count grows with the zone map, not
    with the data, and turns the point-in-box lookup into an equi-join.
    """
    return boxes.select(
        "tz_name",
        "lat_min",
        "lat_max",
        "lon_min",
        "lon_max",
        "priority",
        F.explode(
            F.sequence(F.floor("lat_min"), F.ceil("lat_max") - 1)
        ).alias("cell_lat"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor("lon_min"), F.ceil("lon_max") - 1)).alias("cell_lon"),
    )


def lookup_timezone(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    out: str = "timezone",
) -> DataFrame:
    """Adds the zone of the box containing each point: lowest priority wins, then tz_name.

    ``keys`` identify a point. The zone is null when no box contains the point or a
    coordinate is null. The lookup is an equi-join on the whole-degree cell with the exact
    range test in the join condition, then one aggregate per point: no nested-loop join.
    """
    cells = zone_cells(boxes)
    pts = points.select(*keys, F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).filter(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    )
    cond = (
        (F.floor(pts["_lat"]) == cells["cell_lat"])
        & (F.floor(pts["_lon"]) == cells["cell_lon"])
        & (pts["_lat"] >= cells["lat_min"])
        & (pts["_lat"] < cells["lat_max"])
        & (pts["_lon"] >= cells["lon_min"])
        & (pts["_lon"] < cells["lon_max"])
    )
    hits = (
        pts.join(cells, cond, "inner")
        .groupBy(*keys)
        .agg(F.min(F.struct("priority", "tz_name")).alias("_best"))
        .select(*keys, F.col("_best.tz_name").alias(out))
    )
    return points.join(hits, list(keys), "left")


def destination_stations(
    airport_list: DataFrame,
    airport_codes: DataFrame,
    catalog: DataFrame,
    boxes: DataFrame,
) -> DataFrame:
    """Stations at the airports of interest, one row per catalogue station, with its zone."""
    icao = matched_icao(airport_list, airport_codes)
    stations = usable_stations(catalog).select(
        "usaf", "wban", "station_name", "icao", "lat", "lon"
    )
    selected = stations.join(icao, "icao", "left_semi")
    return lookup_timezone(selected, boxes, ["usaf", "wban"]).select(
        "usaf", "wban", "station_name", "icao", "lat", "lon", "timezone"
    )


def station_years(stations: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Every selected station in every requested year (the units the archive is loaded in)."""
    year_col = F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    return stations.select("*", year_col)


def zone_pairs(stations: DataFrame) -> DataFrame:
    """Distinct (icao, timezone) pairs of the selected stations."""
    return stations.select("icao", "timezone").distinct()


def single_zone_per_icao(stations: DataFrame) -> DataFrame:
    """The zone of each icao whose stations name exactly one distinct non-null zone."""
    return (
        stations.groupBy("icao")
        .agg(F.count_distinct("timezone").alias("_nz"), F.max("timezone").alias("timezone"))
        .filter(F.col("_nz") == 1)
        .select("icao", "timezone")
    )


def last_station_per_icao_year(rows: DataFrame) -> DataFrame:
    """For each (icao, year), the station with the greatest (usaf, wban) among ``rows``.

    A small aggregate (combined map-side) instead of a window over each airport-year, so a
    busy airport never lands in a single task. The row count rides along so that the
    optimizer keeps ``rows`` as it is: when ``rows`` is a distinct result, the kept-station
    table then reads the same shuffle output as the rows it filters (the exchange is reused)
    instead of scanning the input a second time.
    """
    return (
        rows.groupBy("icao", "year")
        .agg(F.max(F.struct("usaf", "wban")).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 0)
        .select("icao", "year", F.col("_kept.usaf").alias("usaf"), F.col("_kept.wban").alias("wban"))
    )
