"""Jobs that relate airports and stations by distance.

All distance joins go through :func:`aerowx.operators.spatial.pairs_within`, an equi-join
on grid cells followed by the exact great-circle test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.functions import fields as fx
from aerowx.functions.geo import haversine_km
from aerowx.operators import clean as cl
from aerowx.operators import spatial as sp
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.operators.events import weather_events
from aerowx.plans import core, derived, series
from aerowx.session import ensure_checkpoint_dir, stored
from aerowx.sources.tables import Tables


def _airports(t: Tables) -> DataFrame:
    return t.airport_codes.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "code", "icao", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )


def _usable_with_coords(t: Tables) -> DataFrame:
    return st.usable_stations(t.station_catalog).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("usaf", "wban", "lat", "lon")


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-airport pair within 50 km, ranked by distance per airport row."""
    t = Tables(spark, data_dir)
    pairs = sp.pairs_within(_airports(t), _usable_with_coords(t), 50.0)
    w = Window.partitionBy("l_code", "l_icao").orderBy("distance_km", "r_usaf", "r_wban")
    return pairs.select(
        F.col("l_code").alias("code"),
        F.col("l_icao").alias("icao"),
        F.col("r_usaf").alias("usaf"),
        F.col("r_wban").alias("wban"),
        "distance_km",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def nearest_station_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest usable station with reports for every airport row."""
    t = Tables(spark, data_dir)
    reporting = t.archive_lines.select(
        fx.file_usaf(F.col("source_file")).alias("usaf"), fx.file_wban(F.col("source_file")).alias("wban")
    ).distinct()
    candidates = _usable_with_coords(t).join(reporting, ["usaf", "wban"], "left_semi")
    return sp.nearest(_airports(t), candidates, ["code", "icao"], ["usaf", "wban"]).select(
        "code", "icao", "usaf", "wban", "distance_km"
    )


def station_airport_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each selected station to the airport rows carrying its code."""
    t = Tables(spark, data_dir)
    stations = core.destination_stations(spark, data_dir).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    airports = t.airport_codes.filter(F.col("icao").isNotNull()).select(
        "icao", "code", F.col("latitude").alias("alat"), F.col("longitude").alias("alon")
    )
    df = stations.join(airports, "icao", "inner").withColumn(
        "distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("alat"), F.col("alon"))
    )
    return df.select("usaf", "wban", "icao", "code", "distance_km", (F.col("distance_km") > 10).alias("far"))


def airport_positions(stations: DataFrame) -> DataFrame:
    """Each icao's position: the mean coordinates of its selected stations."""
    return stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("icao").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
    )


def _near_airports(spark: SparkSession, data_dir: str, radius_km: float) -> DataFrame:
    """Airports (``nbr``) within ``radius_km`` of each airport (``icao``), itself included.

    Airports with no other one near are left out.
    """
    pos = airport_positions(core.destination_stations(spark, data_dir))
    pairs = sp.pairs_within(pos, pos, radius_km).select(
        F.col("l_icao").alias("icao"), F.col("r_icao").alias("nbr"), "distance_km"
    )
    n_near = F.count(F.lit(1)).over(Window.partitionBy("icao"))
    return pairs.withColumn("_n", n_near).filter(F.col("_n") > 1).drop("_n")


def neighbor_temperature_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-hours whose temperature departs strongly from the median of nearby airports."""
    return compared_with_near(core.hourly_weather_lenient(spark, data_dir), _near_airports(spark, data_dir, 150.0))


def _sent_to_near(hours: DataFrame, near: DataFrame, *hour: str) -> DataFrame:
    """Hourly rows (of airport ``nbr``) repeated for every near airport ``icao`` that has hours too.

    `near` is a table as from :func:`_near_airports`. The rows are dealt out by the columns `hour`
    before they are repeated, so that airports of one hour meet without another shuffle.
    """
    hours = stored(hours, "hours_sent_to_near")
    reporting = stored(hours.select("nbr").distinct(), "airports_with_hours")
    # Pairs of airports: their number depends on the map, not on the archive's length.
    pairs = near.join(reporting, "nbr", "left_semi").join(reporting.withColumnRenamed("nbr", "icao"), "icao", "left_semi")
    # A fixed number of parts, as Spark would join small ones without knowing how their rows multiply.
    parts = int(hours.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hours.repartition(parts, *hour).join(F.broadcast(pairs), "nbr")


def compared_with_near(hourly: DataFrame, near: DataFrame) -> DataFrame:
    """Each hourly temperature against the median of at least three near airports in that hour.

    `near` is a table as from :func:`_near_airports`. Each temperature is sent to all airports near
    its own, itself included, and they are compared where they meet; so the hourly table is made
    once and grouped once.
    """
    known = hourly.filter(F.col("temperature_c").isNotNull())
    sent = known.select("date", F.col("icao").alias("nbr"), "time_utc", "temperature_c")
    own = F.col("nbr") == F.col("icao")
    theirs = F.when(~own, F.col("temperature_c"))
    agg = (
        _sent_to_near(sent, near, "date", "time_utc")
        .groupBy("date", "icao", "time_utc")
        .agg(
            F.max(F.when(own, F.col("temperature_c"))).alias("temperature_c"),
            F.count(theirs).alias("n_neighbors"),
            F.median(theirs).alias("neighbor_median"),
        )
    )
    departure = F.col("temperature_c") - F.col("neighbor_median")
    return agg.filter(F.col("temperature_c").isNotNull() & (F.col("n_neighbors") >= 3)).select(
        "date",
        "icao",
        "time_utc",
        "n_neighbors",
        "neighbor_median",
        departure.alias("departure"),
        (F.abs(departure) > 10).alias("suspect"),
    )


def spatial_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing airport-hour temperatures filled from nearby airports by inverse-distance weights."""
    clean = core.clean_observations(spark, data_dir)
    hourly = sm.hourly_means(clean, skip_nulls=True, complete=["temperature_c"])
    return filled_from_near(hourly, _near_airports(spark, data_dir, 150.0))


def filled_from_near(hourly: DataFrame, near: DataFrame) -> DataFrame:
    """Missing temperatures from at least two near airports, as in :func:`compared_with_near`.

    A temperature is missing where a report of the hour lacks it (`temperature_c_complete` is
    false), or where the hour has no report but lies between the airport's first and last.
    """
    sent = series._hourly_with_start(hourly).select(
        F.col("icao").alias("nbr"), "hour_start", "temperature_c", "temperature_c_complete"
    )
    own = F.col("nbr") == F.col("icao")
    theirs = F.when(~own, F.col("temperature_c"))
    weight = F.when(theirs.isNotNull(), 1.0 / F.pow(F.greatest(F.col("distance_km"), F.lit(0.1)), 2))
    met = (
        _sent_to_near(sent, near, "hour_start")
        .groupBy("icao", "hour_start")
        .agg(
            F.max(F.when(own, F.col("temperature_c_complete"))).alias("known"),
            (F.sum(theirs * weight) / F.sum(weight)).alias("filled_c"),
            F.count(theirs).alias("n_sources"),
        )
    )
    airport = Window.partitionBy("icao")
    reported = F.when(F.col("known").isNotNull(), F.col("hour_start"))
    spans = met.withColumns({"first": F.min(reported).over(airport), "last": F.max(reported).over(airport)})
    missing = F.col("hour_start").between(F.col("first"), F.col("last")) & ~F.coalesce("known", F.lit(False))
    return spans.filter(missing & (F.col("n_sources") >= 2)).select("icao", "hour_start", "filled_c", "n_sources")


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stations that are the same place under different ids, grouped transitively."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    cat = t.station_catalog.dropDuplicates(["usaf", "wban"]).select(
        "usaf", "wban", "icao", "lat", "lon", F.concat_ws("-", "usaf", "wban").alias("id")
    )
    # Shared codes link each station to the code's smallest id (a star, not all pairs).
    coded = cat.filter(F.col("icao").isNotNull() & (F.trim("icao") != ""))
    hub = coded.groupBy("icao").agg(F.min("id").alias("hub"))
    code_edges = coded.join(hub, "icao").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    near = sp.pairs_within(cat.select("id", "lat", "lon"), cat.select("id", "lat", "lon"), 1.0).filter(
        F.col("l_id") < F.col("r_id")
    )
    near_edges = near.select(F.col("l_id").alias("src"), F.col("r_id").alias("dst"))
    labels = sp.component_labels(cat.select("id"), code_edges.unionByName(near_edges))
    sized = labels.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("label")))
    return cat.join(sized, "id").select(
        "usaf", "wban", F.col("label").alias("group_id"), "group_size"
    )


def diversion_alternates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each airport's five nearest others were usable while it was in instrument conditions."""
    ensure_checkpoint_dir(spark)
    # The search and both sides of the comparison start from this small table, not from the archive.
    hours = derived.flight_category_hourly(spark, data_dir).checkpoint()
    airports = (
        core.destination_stations(spark, data_dir)
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("icao")
        .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
        .join(hours, "icao", "left_semi")
        .checkpoint()
    )
    pairs = sp.nearest_others(airports, "icao", 5).withColumnRenamed("other", "alternate_icao")
    low = hours.filter(F.col("category").isin("IFR", "LIFR")).drop("category")
    there = hours.select(
        "date", "time_utc", F.col("icao").alias("alternate_icao"), F.col("category").isin("VFR", "MVFR").alias("usable")
    )
    counts = (
        pairs.drop("distance_km")
        .join(low, "icao")
        .join(there, ["alternate_icao", "date", "time_utc"])
        .groupBy("icao", "alternate_icao")
        .agg(F.count(F.lit(1)).alias("n_low_hours"), F.count_if("usable").alias("n_usable"))
    )
    return pairs.join(counts, ["icao", "alternate_icao"], "left").select(
        "icao",
        "alternate_icao",
        "distance_km",
        F.coalesce("n_low_hours", F.lit(0).cast("bigint")).alias("n_low_hours"),
        F.coalesce("n_usable", F.lit(0).cast("bigint")).alias("n_usable"),
        (F.col("n_usable") / F.col("n_low_hours")).alias("usable_share"),
    )


def stations_near_codes(
    airport_list: DataFrame, airport_codes: DataFrame, catalog: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Usable stations within `radius_km` of each airport of interest: `code`, `usaf`, `wban`, `distance_km`, `own_station`.

    A code may stand for several positions; the least distance counts. `own_station` tells
    whether the station carries one of the code's icao.
    """
    airports = airport_codes.select(
        F.trim("code").alias("code"), "icao", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).join(st.requested_codes(airport_list), "code", "left_semi")
    stations = st.usable_stations(catalog).select("usaf", "wban", "icao", "lat", "lon")
    near = (
        sp.pairs_within(airports, stations, radius_km)
        .groupBy(F.col("l_code").alias("code"), F.col("r_usaf").alias("usaf"), F.col("r_wban").alias("wban"))
        .agg(F.min("distance_km").alias("distance_km"), F.first("r_icao").alias("icao"))
    )
    own = airports.filter(F.col("icao").isNotNull()).select("code", "icao", F.lit(True).alias("_own")).distinct()
    return near.join(own, ["code", "icao"], "left").select(
        "code", "usaf", "wban", "distance_km", F.coalesce("_own", F.lit(False)).alias("own_station")
    )


def nearest_hourly(lines: DataFrame, near: DataFrame) -> DataFrame:
    """Hourly means of each code from the nearest of its stations that reported in that hour.

    `near` is a table as from :func:`stations_near_codes`. Each station's hours are averaged
    once, however many airports it lies near. Which station serves an airport is settled day by
    day, with the hours of a day as bits of a number; the means are joined to that choice and
    need no sorting or grouping for each airport.
    """
    # A station stands for itself here, so its id takes the place of the airport's.
    by_itself = near.select("usaf", "wban", F.concat_ws("-", "usaf", "wban").alias("icao")).distinct()
    clean = cl.clean_observations(lines, by_itself, shared_icao="merge")
    hourly = stored(sm.hourly_means(clean, skip_nulls=True), "station_hours")
    means = [c for c in hourly.columns if c not in ("date", "icao", "time_utc")]
    hour = F.call_function("shiftleft", F.lit(1), F.substring("time_utc", 1, 2).cast("int"))
    days = hourly.groupBy("icao", "date").agg(F.bit_or(hour).alias("_hours"))
    nearer = Window.partitionBy("code", "date").orderBy("distance_km", "usaf", "wban").rowsBetween(Window.unboundedPreceding, -1)
    served = F.coalesce(F.bit_or("_hours").over(nearer), F.lit(0))
    chosen = (
        days.join(near.withColumn("icao", F.concat_ws("-", "usaf", "wban")), "icao")
        .withColumn("_served", served)
        .withColumn("_hours", F.col("_hours").bitwiseAND(F.bitwise_not("_served")))
        .filter(F.col("_hours") != 0)
    )
    return (
        hourly.join(chosen, ["icao", "date"])
        .filter(F.col("_hours").bitwiseAND(hour) != 0)
        .select("code", "date", "time_utc", "usaf", "wban", "distance_km", "own_station", *means)
    )


def airport_weather_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of every airport of interest from its nearest reporting station within 50 km."""
    t = Tables(spark, data_dir)
    # Stored first, so that Spark knows its true size when it plans the join with the archive.
    near = stored(stations_near_codes(t.airport_list, t.airport_codes, t.station_catalog), "stations_near_codes")
    return nearest_hourly(t.archive_lines, near)


def low_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument-condition hours joined into events, by following hours or by airports within 300 km."""
    ensure_checkpoint_dir(spark)
    categories = derived.flight_category_hourly(spark, data_dir).filter(F.col("category").isin("IFR", "LIFR"))
    hours = series._hourly_with_start(categories).select(
        "icao", "hour_start", (F.col("category") == "LIFR").alias("severe")
    )
    near = _near_airports(spark, data_dir, 300.0).filter(F.col("icao") < F.col("nbr"))
    return weather_events(hours, near, lambda table: table.checkpoint())
