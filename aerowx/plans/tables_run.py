"""One run of the whole weather job for chosen years, stored with a record of what it did.

A run decodes the archive once, into typed reports under a folder of its own, and makes all
tables from those. Its record is written last. Readers take each year's reports from the latest
recorded run that loaded it, so a run replaces exactly the years it loads, a run that stopped
half-way is never seen, and running again gives the same tables.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.operators import clean as cl
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.plans.core import daily_from
from aerowx.session import path_exists, work_dir
from aerowx.sources import files
from aerowx.sources.tables import Tables, read_readable

RUN_RECORD = (
    "run string, years array<int>, finished_at timestamp, completed_stations long, selected_stations long, "
    "unreadable array<string>"
)


def load_weather_tables(spark: SparkSession, data_dir: str, root: str, years: Sequence[int] = schemas.DEFAULT_YEARS) -> str:
    """Loads the file ``years`` of the selected stations and stores all tables; returns the run's folder.

    The folder, new under ``root``, holds

    - ``clean``: clean reports as CSV by airport and year (one station per airport and year);
    - ``hourly``: hourly means as CSV, sorted by airport, date and hour;
    - ``daily``: daily extremes as CSV, sorted by station, file year and date;
    - ``rejected``: lines that are no reports, each once, with the first check that it fails:
      ``short``, ``bad_date`` or ``bad_time``;
    - ``reports``: the typed lines that the others are made from.

    Damaged files of the archive are left out and named in the run's record, which also counts
    the selected stations and those with reports. An empty daily table is written with a warning.
    """
    log = logging.getLogger("aerowx")
    t = Tables(spark, data_dir)
    stations = st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)
    lines, unreadable = read_readable(spark, data_dir, "archive_lines")
    for path in unreadable:
        log.warning("Skipped unreadable file %s", path)
    run = f"{root}/runs/{uuid.uuid4().hex}"

    typed = cl.station_lines(lines, stations, years).select(
        "source_file",
        "line_no",
        F.when(~F.col("clean_ok"), F.col("reason")).alias("reason"),
        F.when(~F.col("clean_ok"), F.col("record")).alias("record"),
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        F.col("file_year").alias("year"),
        "icao",
        F.col("obs_date").alias("date"),
        "time",
        *[value.alias(name) for name, value in cl.measure_columns().items()],
    )
    typed.write.parquet(f"{run}/reports")
    typed = spark.read.schema(typed.schema).parquet(f"{run}/reports")
    rejected = typed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "icao", "year", "reason", "record")
    rejected.dropDuplicates(["source_file", "line_no"]).write.parquet(f"{run}/rejected")

    reports = typed.filter(F.col("reason").isNull()).drop("reason", "record", "source_file", "line_no")
    clean = cl.keep_last_station(reports.select("usaf", "wban", *schemas.CLEAN_COLUMNS).distinct())
    files.write_station_year_csv(clean, f"{run}/clean")
    hourly = sm.hourly_means(files.read_station_year_csv(spark, f"{run}/clean")[0])
    files.write_sorted_csv(hourly, f"{run}/hourly", ["icao", "date", "time_utc"])
    by_station = ["usaf", "wban", "year"]
    daily = daily_from(reports, stations, t.zone_offsets, keep=by_station)
    files.write_sorted_csv(daily, f"{run}/daily", [*by_station, "date", "icao"], schemas.DAILY_COLUMNS)
    if run_table(spark, run, "daily").isEmpty():
        log.warning("No daily weather for %s; check the station list and the archive.", list(years))

    done = stations.select("usaf", "wban").join(reports.select("usaf", "wban").distinct(), ["usaf", "wban"], "left_semi").count()
    selected = stations.count()
    log.info("%d of %d stations have reports in %s", done, selected, list(years))
    record = spark.range(1).select(
        F.lit(run).alias("run"),
        F.array(*[F.lit(int(year)) for year in years]).cast("array<int>").alias("years"),
        F.current_timestamp().alias("finished_at"),
        F.lit(done).cast("long").alias("completed_stations"),
        F.lit(selected).cast("long").alias("selected_stations"),
        F.array(*map(F.lit, unreadable)).cast("array<string>").alias("unreadable"),
    )
    record.write.mode("append").parquet(f"{root}/records")
    return run


def run_records(spark: SparkSession, root: str) -> DataFrame:
    """What each finished run loaded, skipped and completed."""
    if not path_exists(spark, f"{root}/records"):
        return spark.createDataFrame([], RUN_RECORD)
    return spark.read.schema(RUN_RECORD).parquet(f"{root}/records")


def run_table(spark: SparkSession, run: str, name: str) -> DataFrame:
    """A table of one run: ``clean``, ``hourly``, ``daily`` or ``rejected``."""
    if name == "clean":
        return files.read_station_year_csv(spark, f"{run}/clean")[0]
    if name == "rejected":
        return spark.read.schema("source_file string, line_no long, icao string, year int, reason string, record string").parquet(f"{run}/rejected")
    schema = {"hourly": schemas.HOURLY_SCHEMA, "daily": schemas.DAILY_SCHEMA}[name]
    return files.read_result_csv(spark, f"{run}/{name}", schema)


def stored_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean reports of every year loaded so far, each from the latest run that loaded it."""
    latest = (
        run_records(spark, root)
        .select("run", "finished_at", F.explode("years").alias("year"))
        .groupBy("year")
        .agg(F.max_by("run", "finished_at").alias("run"))
        .groupBy("run")
        .agg(F.collect_list("year").alias("years"))
        .collect()
    )
    parts = [run_table(spark, row["run"], "clean").filter(F.col("year").isin(row["years"])) for row in latest]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.CLEAN_SCHEMA)


def stored_row_counts(spark: SparkSession, run: str) -> DataFrame:
    """Rows, and first and last date, of each airport in each table of a run, as read back from storage."""
    counts = []
    for name in ("clean", "rejected", "hourly", "daily"):
        table = run_table(spark, run, name)
        date = F.col("date") if name != "rejected" else F.lit(None).cast("date")
        counts.append(
            table.groupBy("icao")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
            .select(F.lit(name).alias("table_name"), "icao", "n_rows", "first_date", "last_date")
        )
    return reduce(DataFrame.unionByName, counts)


def weather_tables_run(spark: SparkSession, data_dir: str, years: Sequence[int] = schemas.DEFAULT_YEARS) -> DataFrame:
    """Loads the chosen years, stores all tables under the work folder, and accounts for their rows."""
    root = work_dir(spark, "weather_tables", hashlib.sha256(data_dir.encode()).hexdigest()[:12])
    return stored_row_counts(spark, load_weather_tables(spark, data_dir, root, years))
