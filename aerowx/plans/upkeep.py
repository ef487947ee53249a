"""Hourly means that are kept current as lines land, with a log of what each batch changed.

Under one root, every batch has a folder in ``reports`` (its clean reports), ``stations`` (which
stations they come from) and ``hours`` (the hours that it changed or removed). ``hours`` is
written last, so a batch counts once that folder is complete: a batch that stopped half-way is
done again, and one that is complete is left alone. No stored hour is ever rewritten; the
current table is the last entry of each hour.

Reports and hours lie in one folder for each month of observation, so a batch reads only the
months that it touches, however long the archive has grown.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.functions import timecols as tc
from aerowx.operators import clean as cl
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.session import path_exists, stored, work_dir
from aerowx.sources.tables import Tables

KEY = ["date", "icao", "time_utc"]
STATION = ["usaf", "wban"]


class HourlyUpkeep:
    """The hourly table of the selected stations, brought up to date batch by batch."""

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame):
        self.spark, self.root, self.stations = spark, root, stations

    def _read(self, name: str, schema: str, before: dt.date | None = None) -> DataFrame:
        """Rows of all batches, or of those before one; batches are dates and sort by time."""
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], f"{schema}, batch date")
        rows = self.spark.read.schema(f"{schema}, batch date").parquet(f"{self.root}/{name}")
        return rows if before is None else rows.filter(F.col("batch") < F.lit(before))

    def _write(self, rows: DataFrame, name: str, batch: dt.date, *folders: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(
            f"{self.root}/{name}/batch={batch}"
        )

    def _kept(self, stations: DataFrame) -> DataFrame:
        """The station that counts for each airport and year: the last of those with reports."""
        return stations.groupBy("icao", "year").agg(F.max(F.struct(*STATION)).alias("kept"))

    def land(self, lines: DataFrame, batch: dt.date) -> None:
        """Adds a batch of lines, which must be later than all before; landing it again changes nothing.

        Only hours with new reports are worked out again, and those of airport-years whose
        station changes.
        """
        if path_exists(self.spark, f"{self.root}/hours/batch={batch}/_SUCCESS"):
            return
        rows = cl.clean_rows(cl.station_lines(lines, self.stations)).select(*STATION, *schemas.CLEAN_COLUMNS)
        self._write(rows.distinct().withColumn("month", tc.month_start(F.col("date"))), "reports", batch, "month")
        reports = self._read("reports", f"{rows._jdf.schema().toDDL()}, month date").filter(F.col("batch") <= F.lit(batch))
        new = reports.filter(F.col("batch") == F.lit(batch))
        station_schema = "icao string, year int, usaf string, wban string"
        self._write(new.select("icao", "year", *STATION).distinct().coalesce(1), "stations", batch)

        stations = self._read("stations", station_schema).filter(F.col("batch") <= F.lit(batch))
        # One row for each airport and year, whatever the archive's size.
        kept = F.broadcast(self._kept(stations))
        earlier = self._kept(stations.filter(F.col("batch") < F.lit(batch))).withColumnRenamed("kept", "old")
        moved = self._kept(stations).join(earlier, ["icao", "year"]).filter("kept <> old").select("icao", "year")

        hour = fx.hour_label(fx.hour_of(F.col("time"))).alias("time_utc")
        touched = new.select(*KEY[:2], hour, "month")
        if not moved.isEmpty():
            again = reports.join(F.broadcast(moved), ["icao", "year"], "left_semi")
            touched = touched.unionByName(again.select(*KEY[:2], hour, "month"))
        # At most one row for each month of the calendar.
        months = [row["month"] for row in touched.select("month").distinct().collect()]
        touched = touched.select(*KEY).distinct()
        every = reports.filter(F.col("month").isin(months)).select("*", hour)
        current = every.join(touched, KEY, "left_semi").join(kept, ["icao", "year"]).filter(F.struct(*STATION) == F.col("kept"))
        after = sm.hourly_means(current.select(*schemas.CLEAN_COLUMNS).distinct())

        def values(name: str) -> Column:
            return F.struct(*schemas.HOURLY_MEASURES).alias(name)

        before = self._latest(self._hours(batch).filter(F.col("month").isin(months))).join(touched, KEY, "left_semi")
        both = after.select(*KEY, values("new")).join(before.select(*KEY, values("old")), KEY, "full")
        changed = both.filter(~F.col("new").eqNullSafe(F.col("old")))
        hours = changed.select(*KEY, "new.*", F.col("new").isNull().alias("removed"), tc.month_start(F.col("date")).alias("month"))
        self._write(hours, "hours", batch, "month")

    def _hours(self, before: dt.date | None = None) -> DataFrame:
        measures = ", ".join(f"{m} double" for m in schemas.HOURLY_MEASURES)
        return self._read("hours", f"date date, icao string, time_utc string, {measures}, removed boolean, month date", before)

    def _latest(self, log: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*schemas.HOURLY_MEASURES, "removed", "batch"), "batch").alias("last")
        hours = log.groupBy(*KEY).agg(last, F.count_if(~F.col("removed")).alias("n_versions"))
        return hours.filter(~F.col("last.removed")).select(
            *KEY, *[f"last.{m}" for m in schemas.HOURLY_MEASURES], F.col("last.batch").alias("last_changed"), "n_versions"
        )

    def table(self, before: dt.date | None = None) -> DataFrame:
        """The hourly table, with the batch that last changed each hour and how many did.

        With ``before``, the table as it was before that batch.
        """
        return self._latest(self._hours(before))


def hourly_weather_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means kept current over monthly loads, with the month that last changed each hour."""
    t = Tables(spark, data_dir)
    stations = st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)
    root = work_dir(spark, "hourly_upkeep", uuid.uuid4().hex)
    upkeep = HourlyUpkeep(spark, root, stored(stations, "upkeep_stations"))
    # Each month's lines are put aside once, so that no batch searches the whole archive for its own.
    month = tc.month_start(F.col("loaded_at").cast("date"))
    t.archive_lines.withColumn("landed", month).write.partitionBy("landed").parquet(f"{root}/lines")
    lines = spark.read.schema(f"{t.archive_lines._jdf.schema().toDDL()}, landed date").parquet(f"{root}/lines")
    for row in lines.select("landed").distinct().orderBy("landed").collect():
        upkeep.land(lines.filter(F.col("landed") == F.lit(row["landed"])).drop("landed"), row["landed"])
    return upkeep.table()
