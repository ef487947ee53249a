"""Jobs that store tables between runs: station-year files, incremental loads and upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.operators import clean as cl
from aerowx.operators import decode
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.session import path_exists, work_dir
from aerowx.sources import files
from aerowx.sources.tables import Tables


def hourly_from_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means rebuilt from stored per-airport-year files, as the second stage of a run.

    The first stage writes the clean rows to a fresh folder under the work folder; this
    stage reads only the data files back, averages them and stores the result as CSV in
    ``hourly``, sorted by airport, date and hour. Unreadable files are listed in
    ``unreadable_station_files`` of the same run folder.
    """
    run = work_dir(spark, "station_files", uuid.uuid4().hex)
    files.write_station_year_csv(
        cl.clean_observations(Tables(spark, data_dir).archive_lines, _stations(spark, data_dir)),
        f"{run}/station_data",
    )
    hourly = hourly_from_folder(spark, f"{run}/station_data", f"{run}/unreadable_station_files")
    files.write_sorted_csv(hourly, f"{run}/hourly", ["icao", "date", "time_utc"])
    return files.read_result_csv(spark, f"{run}/hourly", schemas.HOURLY_SCHEMA)


def hourly_from_folder(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Hourly means over the station-year CSV files of ``folder``."""
    rows, bad = files.read_station_year_csv(spark, folder)
    if report_path:
        bad.write.mode("overwrite").parquet(report_path)
    return sm.hourly_means(rows)


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)


# ---------------------------------------------------------------------------------------
# Incremental clean load


class IncrementalCleanLoad:
    """Keeps a stored clean table current as archive lines land, batch by batch.

    Layout under ``root``: ``stations`` holds distinct clean rows per station, partitioned
    by (icao, year); ``clean`` the published clean table with the same partitions;
    ``rejects`` the quarantined lines, one partition per batch; ``mark`` the ``loaded_at``
    high-water mark, written only after the batch's tables are committed. A batch rewrites
    only the (icao, year) partitions its lines touch and re-chooses the kept station there.
    Re-running a batch after a crash reproduces the same partitions, so nothing doubles.
    """

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame):
        self.spark = spark
        self.root = root
        self.stations = stations

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def mark(self):
        """The last committed ``loaded_at``, or None before the first batch."""
        if not path_exists(self.spark, self._path("mark")):
            return None
        marks = self.spark.read.schema("loaded_at timestamp_ntz").parquet(self._path("mark"))
        return marks.agg(F.max("loaded_at")).first()[0]

    def load(self, lines: DataFrame, upto) -> None:
        """Loads lines with ``mark < loaded_at <= upto`` as one batch."""
        done = self.mark()
        batch = lines.filter(F.col("loaded_at") <= F.lit(upto))
        if done is not None:
            batch = batch.filter(F.col("loaded_at") > F.lit(done))
        self.apply(batch, str(upto).replace(" ", "T"))
        self.spark.createDataFrame([(upto,)], "loaded_at timestamp_ntz").write.mode("append").parquet(
            self._path("mark")
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Merges one batch of lines; re-applying the same batch changes nothing."""
        parsed = cl.station_lines(batch, self.stations)
        rejects = decode.unique_lines(
            parsed.filter(~F.col("clean_ok")).select("source_file", "line_no", "loaded_at", "length")
        ).withColumn("batch", F.lit(batch_id))
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch"
        ).parquet(self._path("rejects"))
        new_rows = cl.clean_rows(parsed).select("usaf", "wban", *schemas.CLEAN_COLUMNS)
        touched = new_rows.select("icao", "year").distinct()
        merged = new_rows
        if path_exists(self.spark, self._path("stations")):
            stored = self.spark.read.schema(new_rows.schema).parquet(self._path("stations"))
            merged = new_rows.unionByName(
                stored.join(touched, ["icao", "year"], "left_semi").select("usaf", "wban", *schemas.CLEAN_COLUMNS)
            )
        merged = merged.distinct()
        staged = self._path("stations_next")
        # Static mode empties the staging folder, so only touched partitions are rewritten below.
        merged.repartition("icao", "year").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("icao", "year").parquet(staged)
        staged_rows = self.spark.read.parquet(staged)
        staged_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "icao", "year"
        ).parquet(self._path("stations"))
        kept = cl.keep_last_station(staged_rows).select(*schemas.CLEAN_COLUMNS)
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "icao", "year"
        ).parquet(self._path("clean"))

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self._path("clean")).select(*schemas.CLEAN_COLUMNS)


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table kept current over four loaded_at batches; returns the stored table."""
    t = Tables(spark, data_dir)
    lines = t.archive_lines
    loader = IncrementalCleanLoad(spark, work_dir(spark, "incremental_clean", uuid.uuid4().hex), _stations(spark, data_dir))
    # Batch bounds are four quantiles of loaded_at: a single aggregate row.
    row = lines.agg(
        F.percentile_approx("loaded_at", [0.25, 0.5, 0.75], 1000).alias("q"), F.max("loaded_at").alias("last")
    ).first()
    cuts = sorted(set(row["q"])) + [row["last"]]
    for upto in cuts:
        loader.load(lines, upto)
    return loader.table()


# ---------------------------------------------------------------------------------------
# Report corrections


def report_versions(lines: DataFrame) -> DataFrame:
    """Per report key, the winning line and the hashes of its distinct report texts."""
    fields = ("date", "time", "report_type", "loaded_at", "record")
    checked = decode.checked_lines(lines, *fields).select(
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        "date",
        "time",
        "report_type",
        "source_file",
        "line_no",
        "loaded_at",
        "record",
        F.sha2(F.substr("record", F.lit(5)), 256).alias("_text"),
    )
    return checked.groupBy("usaf", "wban", "date", "time", "report_type").agg(
        F.max(F.struct("loaded_at", "line_no", "source_file", "record")).alias("_win"),
        F.array_sort(F.collect_set("_text")).alias("texts"),
    ).select(
        "usaf", "wban", "date", "time", "report_type",
        "_win.source_file", "_win.line_no", "_win.loaded_at", "_win.record", "texts",
    )


def merge_reports(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert by report key: the later ``loaded_at`` wins (then line_no, then source_file).

    Version texts are unioned, so re-merging a batch leaves the table unchanged.
    """
    if stored is None:
        return incoming
    both = stored.unionByName(incoming)
    return both.groupBy("usaf", "wban", "date", "time", "report_type").agg(
        F.max(F.struct("loaded_at", "line_no", "source_file", "record")).alias("_win"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("texts")))).alias("texts"),
    ).select(
        "usaf", "wban", "date", "time", "report_type",
        "_win.source_file", "_win.line_no", "_win.loaded_at", "_win.record", "texts",
    )


def apply_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports upserted so a later-loaded line for the same key replaces the earlier one.

    The lines are merged in two batches split at the median ``loaded_at`` into a stored
    table under the work folder. Merging a batch again changes nothing.
    """
    lines = Tables(spark, data_dir).archive_lines
    root = work_dir(spark, "report_corrections", uuid.uuid4().hex)
    split = lines.agg(F.percentile_approx("loaded_at", 0.5, 1000)).first()[0]
    first = report_versions(lines.filter(F.col("loaded_at") <= F.lit(split)))
    second = report_versions(lines.filter(F.col("loaded_at") > F.lit(split)))
    stored = None
    for i, batch in enumerate((first, second)):
        merged = merge_reports(stored, batch)
        merged.write.mode("overwrite").parquet(f"{root}/v{i}")
        stored = spark.read.parquet(f"{root}/v{i}")
    return stored.select(
        "usaf", "wban", "date", "time", "report_type", "source_file", "line_no", "loaded_at", "record",
        F.size("texts").cast("bigint").alias("n_versions"),
    )
