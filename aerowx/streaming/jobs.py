"""Structured Streaming jobs over archive lines as they land.

The source is a table of archive lines, one parquet file or a folder of them; new
files are picked up as they appear. Every job keeps its progress in a checkpoint under the
shared work folder, so a stopped job resumes where it left off without losing or repeating
lines. Each job here runs until the available files are consumed (``availableNow``) and
returns the sink table; a deployment runs the same query with a processing-time trigger.

Retried loads repeat a line exactly. Loads may arrive in any order, so repeats are dropped by
the line's file and number, without a time limit.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.functions import timecols as tc
from aerowx.operators import clean as cl
from aerowx.operators import decode
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.plans import series
from aerowx.plans.storage import IncrementalCleanLoad
from aerowx.session import path_exists, work_dir
from aerowx.sources.tables import Tables


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive lines of ``folder`` as a stream, from one file, several, or a folder of part files."""
    reader = spark.readStream.schema(schemas.ARCHIVE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/archive_lines*.parquet")


_EPOCH = "1970-01-01 00:00:00"


def event_time(ntz) -> "F.Column":
    """A zoned timestamp for watermarks, equal to the UTC reading of an NTZ timestamp."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ntz))


def from_event_time(ts) -> "F.Column":
    """The NTZ timestamp whose UTC reading is ``ts``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH).cast("timestamp_ntz"))


def unique_stream_lines(lines: DataFrame) -> DataFrame:
    """Drops retried copies of a line, in whatever order loads arrive.

    The names and numbers of all lines seen are kept as state, so no line is lost for being
    late; on a large archive keep that state in RocksDB. Adds ``_load_ts``, the zoned event
    time of ``loaded_at``.
    """
    return lines.withColumn("_load_ts", event_time(F.col("loaded_at"))).dropDuplicates(["source_file", "line_no"])


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _root(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "streams", name, uuid.uuid4().hex)


def ingest_archive(spark: SparkSession, source: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Decoded lines and short-line quarantine, appended exactly once per line."""
    parsed = decode.parse_lines(unique_stream_lines(line_stream(spark, source)))
    full = parsed.filter(F.col("length") >= schemas.FIXED_PART_LENGTH).select(*schemas.DECODED_COLUMNS)
    short = parsed.filter(F.col("length") < schemas.FIXED_PART_LENGTH).select(
        "source_file", "line_no", "length", "record", "loaded_at"
    )
    _run(full.writeStream.format("parquet").option("path", f"{root}/decoded"), f"{root}/ck_decoded")
    _run(short.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{root}/ck_quarantine")
    return spark.read.parquet(f"{root}/decoded"), spark.read.parquet(f"{root}/quarantine")


def stream_ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded archive lines ingested as a stream, each distinct line exactly once."""
    decoded, _ = ingest_archive(spark, data_dir, _root(spark, "ingest"))
    return decoded.select(*schemas.DECODED_COLUMNS)


def stream_late_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landing more than six hours after their observation, set aside as they arrive."""
    root = _root(spark, "late_lines")
    parsed = decode.parse_lines(unique_stream_lines(line_stream(spark, data_dir))).filter(F.col("clean_ok"))
    lag_h = tc.seconds_between(F.col("obs_time"), F.col("loaded_at")) / 3600.0
    late = parsed.select("source_file", "line_no", "obs_time", "loaded_at", lag_h.alias("lag_hours")).filter(
        F.col("lag_hours") > 6
    )
    _run(late.writeStream.format("parquet").option("path", f"{root}/late"), f"{root}/ck")
    return spark.read.parquet(f"{root}/late")


def stream_loader_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed and their delay per load hour, updated as lines arrive."""
    root = _root(spark, "loader_lag")
    parsed = decode.parse_lines(unique_stream_lines(line_stream(spark, data_dir))).filter(F.col("clean_ok"))
    lag = tc.minutes_between_exact(F.col("obs_time"), F.col("loaded_at"))
    agg = parsed.groupBy(F.window("_load_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg(lag).alias("mean_lag_min"), F.max(lag).alias("max_lag_min")
    )
    out = agg.select(from_event_time(F.col("w.start")).alias("load_hour"), "n_lines", "mean_lag_min", "max_lag_min")
    return publish_complete(spark, out, root)


def publish_complete(
    spark: SparkSession, aggregated: DataFrame, root: str, finish: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Runs a streaming aggregation in complete mode; each trigger's result, after ``finish``, is
    written under its batch id and recorded as published only after the write. Returns the latest.

    Used where the state is bounded by the calendar (one row per hour or airport-day), so
    the complete result stays small while every late line still updates its group.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{root}/result/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").parquet(f"{root}/published")

    _run(aggregated.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/ck")
    latest = spark.read.parquet(f"{root}/published").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{root}/result/batch={latest}")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)


def stream_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extremes per airport and IANA local day, maintained as lines stream in.

    Minima and maxima merge, so this is a plain streaming aggregation whose state (one row
    per airport-day) is checkpointed; late lines update their day. The sink keeps the
    latest complete result of each trigger, written by batch id.
    """
    root = _root(spark, "daily_extremes")
    stations = _stations(spark, data_dir)
    lines = line_stream(spark, data_dir)
    rows = cl.all_station_rows(lines, stations)
    zones = stations.select("usaf", "wban", "timezone").filter(F.col("timezone").isNotNull())
    local = rows.join(zones, ["usaf", "wban"], "inner").withColumn(
        "date",
        F.to_date(tc.utc_to_local(tc.utc_timestamp(F.col("date"), F.col("time")), F.col("timezone"))),
    )
    daily = sm.daily_min_max(local, ["date", "icao"])
    return publish_complete(spark, daily, root).select(*schemas.DAILY_COLUMNS)


def _clean_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    refresh: Callable[[DataFrame, DataFrame, str], None],
) -> str:
    """Runs the incremental clean load over the line stream; after each batch ``refresh``
    rebuilds a derived table for the airports the batch touched. Returns the root folder."""
    root = _root(spark, name)
    loader = IncrementalCleanLoad(spark, f"{root}/clean", _stations(spark, data_dir))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is bounded by the trigger size; it is read several times below.
        batch = batch.persist()
        try:
            touched = cl.station_lines(batch, loader.stations).select("icao").distinct()
            if touched.isEmpty():
                return
            loader.apply(batch, f"stream-{batch_id}")
            refresh(loader.table(), touched, root)
        finally:
            batch.unpersist()

    _run(line_stream(spark, data_dir).writeStream.foreachBatch(on_batch), f"{root}/ck")
    return root


def _rewrite_by_icao(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("icao").parquet(path)


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient hourly means per airport maintained as lines stream in; late lines update
    their hour. Each batch rewrites only the hourly partitions of the airports it touched."""

    def refresh(clean: DataFrame, touched: DataFrame, root: str) -> None:
        rows = clean.join(touched, "icao", "left_semi")
        _rewrite_by_icao(sm.hourly_means(rows, skip_nulls=True), f"{root}/hourly")

    root = _clean_table_stream(spark, data_dir, "hourly", refresh)
    return spark.read.parquet(f"{root}/hourly").select(*schemas.HOURLY_COLUMNS)


def _newest_before(per_load: DataFrame) -> DataFrame:
    """Adds `newest_before`, the greatest `newest` among rows of an earlier `loaded_at`.

    `per_load` has one row per `loaded_at`. A running maximum over load minutes and one within
    each minute avoid sorting all load times in one task; the minutes are bounded by the calendar.
    """
    per_load = per_load.withColumn("_minute", F.date_trunc("minute", "loaded_at"))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = per_load.groupBy("_minute").agg(F.max("newest").alias("_top"))
    minutes = minutes.select("_minute", F.max("_top").over(earlier).alias("_before"))
    within = Window.partitionBy("_minute").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_load.withColumn("_within", F.max("newest").over(within))
        .join(minutes, "_minute")
        .select("loaded_at", "newest", F.greatest("_before", "_within").alias("newest_before"))
    )


def _hours_of_last_station(rows: DataFrame) -> DataFrame:
    """Lenient hourly means; of stations that share an icao, the greatest with rows in an hour counts there."""
    hour = Window.partitionBy("date", "icao", fx.hour_of(F.col("time")))
    station = F.struct("usaf", "wban")
    kept = rows.withColumn("_kept", F.max(station).over(hour)).filter(station == F.col("_kept"))
    return sm.hourly_means(kept.select(*schemas.CLEAN_COLUMNS).distinct(), skip_nulls=True)


class FinalHours:
    """Hourly means that are written once, when no line can change them any more.

    A line is late when its observation is more than ``LATENESS_H`` hours behind the newest
    observation among the lines loaded before it. An hour is final once every further line of it
    would be late. Each micro-batch writes under its number in ``root``: ``late`` (lines set
    aside), ``hours`` (means that became final), ``open`` (clean rows of hours that are not
    final, a few hours' worth) and, last, ``progress``. A batch that is run again after a stop
    starts from the batch before it and replaces its own folders.

    Lines are expected in the order of their load times. A line of an hour that is already final
    is set aside, whenever it was loaded; so is a repeated copy that lands that late.
    """

    LATENESS_H = 3

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame):
        self.spark, self.root, self.stations = spark, root, stations

    def _last(self, before: int | None = None):
        """The progress of the last finished batch, or None."""
        if not path_exists(self.spark, f"{self.root}/progress"):
            return None
        done = self.spark.read.parquet(f"{self.root}/progress")
        if before is not None:
            done = done.filter(F.col("batch") < before)
        return done.orderBy(F.desc("batch")).first()

    def _final(self, newest) -> "F.Column":
        """Whether the hour of ``obs_time`` can only get late lines after an observation at ``newest``."""
        end = F.timestamp_add("HOUR", F.lit(1 + self.LATENESS_H), F.date_trunc("hour", "obs_time").cast("timestamp_ntz"))
        return F.coalesce(end <= F.lit(newest).cast("timestamp_ntz"), F.lit(False))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid = cl.clean_rows(cl.station_lines(batch, self.stations), F.col("loaded_at"), F.col("obs_time")).persist()
        try:
            self._apply(valid, batch_id)
        finally:
            valid.unpersist()

    def _apply(self, valid: DataFrame, batch_id: int) -> None:
        last = self._last(batch_id)
        loads = valid.select("loaded_at", F.col("obs_time").alias("newest"))
        if last:
            # Two rows stand for all earlier batches: the last load time, and everything before it.
            before = last["loaded_at"] - dt.timedelta(microseconds=1)
            seen = [(last["loaded_at"], last["newest"]), (before, last["newest_before"])]
            loads = loads.unionByName(self.spark.createDataFrame(seen, loads.schema))
        marks = _newest_before(loads.groupBy("loaded_at").agg(F.max("newest").alias("newest"))).persist()
        try:
            top = marks.orderBy(F.desc("loaded_at")).first()
            if top is None:
                return
            behind = F.col("obs_time") < F.timestamp_add("HOUR", F.lit(-self.LATENESS_H), F.col("newest_before"))
            late = F.coalesce(behind, F.lit(False)) | self._final(last["newest_before"] if last else None)
            lines = valid.join(marks.drop("newest"), "loaded_at").withColumn("late", late)
            self._write(
                lines.filter("late").select("source_file", "line_no", "loaded_at", "obs_time", "newest_before").distinct(),
                "late", batch_id,
            )
            rows = lines.filter(~F.col("late")).select("usaf", "wban", "obs_time", *schemas.CLEAN_COLUMNS)
            if last:
                rows = rows.unionByName(self.spark.read.parquet(f"{self.root}/open/batch={last['batch']}"))
            final = self._final(top["newest_before"])
            self._write(_hours_of_last_station(rows.filter(final)), "hours", batch_id)
            self._write(rows.filter(~final).distinct(), "open", batch_id)
            progress = [(top["loaded_at"], top["newest"], top["newest_before"])]
            self._write(self.spark.createDataFrame(progress, marks.schema), "progress", batch_id)
        finally:
            marks.unpersist()

    def _write(self, table: DataFrame, name: str, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def final(self) -> DataFrame:
        """Hours that no line can change any more."""
        return self.spark.read.parquet(f"{self.root}/hours").select(*schemas.HOURLY_COLUMNS)

    def so_far(self) -> DataFrame:
        """The final hours and, from the lines that have landed, those still open."""
        still_open = self.spark.read.parquet(f"{self.root}/open/batch={self._last()['batch']}")
        return self.final().unionByName(_hours_of_last_station(still_open))


def final_hours(
    spark: SparkSession, source: str, stations: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> FinalHours:
    """Runs the lines of ``source`` that have not been read yet into the final hours kept in ``root``."""
    hours = FinalHours(spark, root, stations)
    _run(line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(hours.apply), f"{root}/ck")
    return hours


def stream_hourly_weather_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient hourly means over the lines that were not late, each hour written once it is final.

    The hours still open when the stream has read everything are averaged from what has landed.
    """
    return final_hours(spark, data_dir, _stations(spark, data_dir), _root(spark, "final_hours")).so_far()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean report per airport, upserted as lines stream in."""

    def refresh(clean: DataFrame, touched: DataFrame, root: str) -> None:
        rows = clean.join(touched, "icao", "left_semi")
        _rewrite_by_icao(series.latest_per_airport(rows), f"{root}/current")

    root = _clean_table_stream(spark, data_dir, "current", refresh)
    return spark.read.parquet(f"{root}/current").select("icao", "obs_time", *schemas.CLEAN_MEASURES)


def _pauses(loads: DataFrame) -> DataFrame:
    """Pauses of more than three hours between the load hours of each station."""
    in_order = Window.partitionBy("usaf", "wban").orderBy("load_hour")
    hours = tc.seconds_between(F.col("silent_from"), F.col("silent_to")) / 3600.0
    return (
        loads.select("usaf", "wban", F.lag("last_load").over(in_order).alias("silent_from"), F.col("first_load").alias("silent_to"))
        .withColumn("silent_hours", hours)
        .filter(F.col("silent_hours") > 3)
    )


def silence_alerts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Alerts for the lines of ``source`` read so far; ``root`` keeps the state between runs.

    The state is the first and last load time of each station and load hour. These merge in any
    order, so a load that lands late closes or splits the pause that it falls into. No pause of
    over three hours can lie within one load hour.
    """
    lines = line_stream(spark, source).select(
        fx.file_usaf(F.col("source_file")).alias("usaf"), fx.file_wban(F.col("source_file")).alias("wban"), "loaded_at"
    )
    loads = lines.groupBy("usaf", "wban", F.date_trunc("hour", "loaded_at").alias("load_hour")).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    )
    return publish_complete(spark, loads, root, _pauses)


def stream_station_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for pauses of more than three hours of load time in a station's lines."""
    return silence_alerts(spark, data_dir, _root(spark, "silence"))
