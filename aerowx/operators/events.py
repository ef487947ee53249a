"""Joining hours of bad weather that touch in time or space into weather events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.operators.components import connected_components


def unbroken_runs(hours: DataFrame) -> DataFrame:
    """Adds `run`, the first hour and the icao of the unbroken stretch of hours that each row is in.

    `hours` has one row per `icao` and `hour_start`. An airport's window holds only its own
    hours, whose number the calendar bounds.
    """
    in_order = Window.partitionBy("icao").orderBy("hour_start")
    stretch = F.timestamp_add("HOUR", -F.row_number().over(in_order), F.col("hour_start"))
    first = F.min("hour_start").over(Window.partitionBy("icao", "_stretch"))
    return (
        hours.withColumn("_stretch", stretch)
        .withColumn("run", F.struct(first.alias("start_hour"), F.col("icao").alias("first_icao")))
        .drop("_stretch")
    )


def weather_events(hours: DataFrame, near: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per event: airport-hours linked by following hours or by nearby airports in one hour.

    `hours` has `icao`, `hour_start` and `severe`, one row per airport and hour; `near` has the
    pairs `icao`, `nbr` of airports that are close together, in one direction or both. Hours
    that follow each other are joined into runs first, so links are sought between runs only
    and long spells need few rounds. The map of airports bounds how many neighbours an hour
    has. `store` must materialise a table. An airport without neighbours forms events by itself.
    """
    rows = store(unbroken_runs(hours))
    theirs = rows.select(F.col("icao").alias("nbr"), "hour_start", F.col("run").alias("b"))
    links = (
        rows.select("icao", "hour_start", F.col("run").alias("a"))
        .join(near.select("icao", "nbr"), "icao")
        .join(theirs, ["nbr", "hour_start"])
        .select("a", "b")
    )
    roots = connected_components(links, store)
    return (
        rows.join(roots, rows["run"] == roots["node"], "left")
        .groupBy(F.coalesce("root", "run").alias("event"))
        .agg(
            F.max("hour_start").alias("end_hour"),
            F.count_distinct("icao").alias("n_airports"),
            F.count_distinct("hour_start").alias("n_hours"),
            F.count(F.lit(1)).alias("n_airport_hours"),
            F.count_if("severe").alias("n_lifr"),
        )
        .select("event.start_hour", "event.first_icao", "end_hour", "n_airports", "n_hours", "n_airport_hours", "n_lifr")
    )
