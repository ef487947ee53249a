"""Audits of the inputs: airport and station lists, the archive listing and the lines.

These jobs explain what the cleaning steps drop and why, per airport, station or file.
They aggregate with partial (map-side) aggregation and join only small dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx import schemas
from aerowx.functions import fields as fx
from aerowx.functions import timecols as tc
from aerowx.operators import clean as cl
from aerowx.operators import decode
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.sources.tables import Tables

def _station_keys() -> list:
    return [F.col("file_usaf").alias("usaf"), F.col("file_wban").alias("wban")]


def _destinations(t: Tables) -> DataFrame:
    return st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)


def airport_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each airport of interest does or does not reach a weather station."""
    t = Tables(spark, data_dir)
    listed = t.airport_list.groupBy("airport_code").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = listed.withColumn("trimmed", F.trim("airport_code"))
    codes = t.airport_codes.select(F.trim("code").alias("trimmed"), "icao")
    stations = st.usable_stations(t.station_catalog).select("icao").distinct()
    icao_ok = codes.join(stations, "icao", "left_semi").select("trimmed").distinct()
    per_code = codes.groupBy("trimmed").agg(
        F.count(F.lit(1)).alias("_n_match"), F.count_distinct("icao").alias("n_icao")
    )
    joined = (
        listed.join(per_code, "trimmed", "left")
        .join(icao_ok.withColumn("_has_station", F.lit(True)), "trimmed", "left")
    )
    problem = (
        F.when(F.col("airport_code").isNull(), "null_code")
        .when(F.col("_n_match").isNull(), "not_in_airport_codes")
        .when(F.col("n_icao") == 0, "no_icao")
        .when(F.col("_has_station").isNull(), "no_station")
        .otherwise("ok")
    )
    return joined.select(
        "airport_code",
        "trimmed",
        "n_rows",
        F.coalesce("n_icao", F.lit(0)).cast("bigint").alias("n_icao"),
        problem.alias("problem"),
    )


def station_catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for catalogue stations that cannot serve as weather sources, and shared codes."""
    t = Tables(spark, data_dir)
    cat = t.station_catalog.select("usaf", "wban", "icao", "lat", "lon")
    known = t.airport_codes.select("icao").filter(F.col("icao").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    zoned = st.lookup_timezone(cat, t.zone_boxes, ["usaf", "wban"])
    blank = F.col("icao").isNull() | (F.trim("icao") == "")
    shared = (
        cat.filter(~blank)
        .groupBy("icao")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("icao", F.lit(True).alias("_shared"))
    )
    df = zoned.join(known, "icao", "left").join(shared, "icao", "left")
    has_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return df.select(
        "usaf",
        "wban",
        F.coalesce(
            (F.col("usaf") == schemas.PLACEHOLDER_USAF) | (F.col("wban") == schemas.PLACEHOLDER_WBAN),
            F.lit(False),
        ).alias("placeholder_id"),
        blank.alias("no_icao"),
        (~blank & F.col("_known").isNull()).alias("unknown_icao"),
        (~has_coords).alias("no_coordinates"),
        (has_coords & F.col("timezone").isNull()).alias("no_zone"),
        F.coalesce(F.col("_shared"), F.lit(False)).alias("shared_icao"),
    )


def archive_manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archive files against the lines that actually landed for each path."""
    t = Tables(spark, data_dir)
    listed = (
        t.archive_files.filter(F.col("path").endswith(".gz"))
        .select("path", "size_bytes")
        .withColumn("listed", F.lit(True))
    )
    lines = t.archive_lines.select(
        F.col("source_file").alias("path"), "line_no", F.length("record").alias("_len")
    )
    per_line = lines.groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_len").alias("_len")
    )
    per_path = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("_len") < schemas.FIXED_PART_LENGTH).cast("bigint")).alias("n_short"),
        F.sum(F.col("_copies") - 1).alias("n_repeated"),
    )
    df = listed.join(per_path, "path", "full")
    listed_col = F.coalesce(F.col("listed"), F.lit(False))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_short = F.coalesce(F.col("n_short"), F.lit(0)).cast("bigint")
    state = (
        F.when(~listed_col, "unlisted")
        .when(n_lines == 0, "empty")
        .when(n_short > 0, "truncated")
        .otherwise("ok")
    )
    return df.select(
        "path",
        listed_col.alias("listed"),
        "size_bytes",
        n_lines.alias("n_lines"),
        n_short.alias("n_short"),
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
        state.alias("state"),
    )


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each station reported in each year of its files."""
    rows = decode.checked_lines(Tables(spark, data_dir).archive_lines, "obs_date", "obs_time")
    in_year = F.year("obs_date") == F.col("file_year")
    hour_key = F.when(in_year, F.date_trunc("hour", F.col("obs_time")))
    agg = rows.groupBy(*_station_keys(), F.col("file_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct(F.date_trunc("hour", F.col("obs_time"))).alias("n_hours"),
        F.count_distinct(hour_key).alias("_in_year_hours"),
        F.min("obs_time").alias("first_obs"),
        F.max("obs_time").alias("last_obs"),
        F.sum((~in_year).cast("bigint")).alias("out_of_year"),
    )
    hours_in_year = F.datediff(
        F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date(F.col("year"), F.lit(1), F.lit(1))
    ) * 24
    return agg.select(
        "usaf",
        "wban",
        "year",
        "n_reports",
        "n_hours",
        "first_obs",
        "last_obs",
        (F.col("_in_year_hours") / hours_in_year).alias("hour_share"),
        "out_of_year",
    )


def sentinel_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per station-year and measure."""
    missing = {}
    for m in schemas.MEASURES:
        if m.raw in ("AA1_depth", "GA1_coverage_code"):
            present = F.col("has_add_aa1") if m.raw == "AA1_depth" else F.col("has_add_ga1")
            is_missing = ~present | (fx.signed_int(F.col(m.raw)) == m.sentinel)
        else:
            is_missing = fx.signed_int(F.col(m.raw)) == m.sentinel
        missing[m.clean] = F.coalesce(is_missing, F.lit(False))
    rows = decode.checked_lines(
        Tables(spark, data_dir).archive_lines, *[v.alias(k) for k, v in missing.items()]
    )
    agg = rows.groupBy(*_station_keys(), F.col("file_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reports"), *[F.count_if(k).alias(k) for k in missing]
    )
    stacked = agg.select(
        "usaf",
        "wban",
        "year",
        "n_reports",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m.clean).alias("measure"), F.col(m.clean).alias("n_missing"))
                    for m in schemas.MEASURES
                ]
            )
        ).alias("_m"),
    )
    return stacked.select(
        "usaf",
        "wban",
        "year",
        F.col("_m.measure").alias("measure"),
        "n_reports",
        F.col("_m.n_missing").alias("n_missing"),
        (F.col("_m.n_missing") / F.col("n_reports")).alias("missing_share"),
    )


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried lines, identical reports on different lines, and conflicting reports.

    The archive is read once and counted in steps of ever fewer rows: copies to lines, lines to
    report texts, texts to times, times to station-years. A text holds its date, time and
    measures, so each text belongs to one time.
    """
    station = ["file_usaf", "file_wban", "file_year"]
    measures = F.concat_ws(
        "|",
        *[F.coalesce(F.col(c), F.lit("\u0000")) for c in
          ("wind_speed", "ceiling_height", "visibility_distance", "temperature",
           "temperature_dewpoint", "air_pressure", "AA1_depth", "GA1_coverage_code")],
    )
    # All fields follow from the line, then from the text; as keys they let Spark group by hashing.
    report = {"date": F.col("date"), "time": F.col("time"), "measures": measures,
              "text": F.sha2(F.substr("record", F.lit(5)), 256)}
    passed = F.col("reason").isNull()
    lines = (
        decode.parse_lines(Tables(spark, data_dir).archive_lines)
        .select("source_file", "line_no", *station, *[F.when(passed, v).alias(k) for k, v in report.items()])
        .groupBy("source_file", "line_no", *station, *report)
        .agg((F.count(F.lit(1)) - 1).alias("repeats"))
    )
    texts = lines.groupBy(*station, *report).agg(F.sum("repeats").alias("retried"), F.count("text").alias("n_lines"))
    times = texts.groupBy(*station, "date", "time").agg(
        F.sum("retried").alias("retried"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("n_lines") - 1)).alias("same"),
        (F.min("measures") != F.max("measures")).alias("conflicting"),
    )
    return times.groupBy(*_station_keys(), F.col("file_year").alias("year")).agg(
        F.sum("retried").alias("retried_rows"),
        F.coalesce(F.sum("same"), F.lit(0)).cast("bigint").alias("same_report"),
        F.count_if("conflicting").alias("conflicting_times"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after observation reports land, per station and month of observation."""
    rows = decode.checked_lines(Tables(spark, data_dir).archive_lines, "obs_date", "obs_time", "loaded_at")
    lag = tc.minutes_between_exact(F.col("obs_time"), F.col("loaded_at"))
    return rows.groupBy(*_station_keys(), tc.month_start(F.col("obs_date")).alias("obs_month")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum((lag > 60).cast("bigint")).alias("n_late_1h"),
        F.sum((lag > 1440).cast("bigint")).alias("n_late_1d"),
        F.max(lag).alias("max_lag_min"),
        F.sum((lag < 0).cast("bigint")).alias("n_early"),
    )


def shared_icao_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports served by several stations, and the rows the one-station rule discards."""
    t = Tables(spark, data_dir)
    stations = _destinations(t)
    rows = cl.station_lines(t.archive_lines, stations).filter(F.col("clean_ok"))
    per_station = decode.unique_lines(
        rows.select("source_file", "line_no", "icao", "file_usaf", "file_wban", "file_year")
    ).groupBy("icao", F.col("file_year").alias("year"), "file_usaf", "file_wban").agg(
        F.count(F.lit(1)).alias("_n")
    )
    agg = per_station.groupBy("icao", "year").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.max(F.struct("file_usaf", "file_wban", "_n")).alias("_kept"),
        F.sum("_n").alias("_total"),
    )
    return agg.filter(F.col("n_stations") >= 2).select(
        "icao",
        "year",
        "n_stations",
        F.col("_kept.file_usaf").alias("kept_usaf"),
        F.col("_kept.file_wban").alias("kept_wban"),
        (F.col("_total") - F.col("_kept._n")).alias("dropped_rows"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each selected station-year was loaded, empty or missing, with counts."""
    t = Tables(spark, data_dir)
    units = st.station_years(_destinations(t).select("usaf", "wban", "icao"))
    parsed = decode.parse_lines(t.archive_lines).filter(F.col("file_year").isNotNull())
    per_line = decode.unique_lines(
        parsed.select("source_file", "line_no", "file_usaf", "file_wban", "file_year", "clean_ok")
    )
    counts = per_line.groupBy(
        F.col("file_usaf").alias("usaf"), F.col("file_wban").alias("wban"), F.col("file_year").alias("year")
    ).agg(
        F.sum(F.col("clean_ok").cast("bigint")).alias("n_rows"),
        F.sum((~F.col("clean_ok")).cast("bigint")).alias("n_rejected"),
        F.count(F.lit(1)).alias("_n_lines"),
    )
    files = (
        t.archive_files.filter(fx.is_archive_file(F.col("path")))
        .select(
            fx.file_usaf(F.col("path")).alias("usaf"),
            fx.file_wban(F.col("path")).alias("wban"),
            fx.file_year(F.col("path")).alias("year"),
            "path",
        )
        .groupBy("usaf", "wban", "year")
        .agg(F.count_distinct("path").alias("n_files"))
    )
    df = units.join(counts, ["usaf", "wban", "year"], "left").join(files, ["usaf", "wban", "year"], "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(n_rows > 0, "ok")
        .when(F.col("n_files").isNotNull() | F.col("_n_lines").isNotNull(), "no_data")
        .otherwise("missing")
    )
    return df.select(
        "usaf",
        "wban",
        "icao",
        F.col("year").cast("int").alias("year"),
        status.alias("status"),
        n_rows.alias("n_rows"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
    )


def completed_stations(report: DataFrame) -> DataFrame:
    """Count of selected stations with at least one loaded year, out of all selected."""
    per_station = report.groupBy("usaf", "wban").agg(
        F.max((F.col("status") == "ok").cast("int")).alias("_done")
    )
    return per_station.agg(
        F.sum("_done").cast("bigint").alias("completed"), F.count(F.lit(1)).alias("selected")
    )


def busiest_stations_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stations with the most distinct archive lines, and their share."""
    t = Tables(spark, data_dir)
    lines = t.archive_lines.select(
        "source_file",
        "line_no",
        fx.file_usaf(F.col("source_file")).alias("usaf"),
        fx.file_wban(F.col("source_file")).alias("wban"),
    ).dropDuplicates(["source_file", "line_no"])
    per_station = lines.groupBy("usaf", "wban").agg(F.count(F.lit(1)).alias("n_lines"))
    # The per-station table has one row per station (a catalogue-sized table), so the
    # global ranking and total run over it alone.
    everything = Window.partitionBy()
    ranked = per_station.select(
        "*",
        F.row_number().over(Window.orderBy(F.desc("n_lines"), "usaf", "wban")).cast("int").alias("rank"),
        (F.col("n_lines") / F.sum("n_lines").over(everything)).alias("share"),
    )
    return ranked.filter(F.col("rank") <= 20).select("rank", "usaf", "wban", "n_lines", "share")


def report_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per station-year by report type and minute of the hour."""
    parsed = decode.parse_lines(Tables(spark, data_dir).archive_lines).filter(
        F.col("length") >= schemas.FIXED_PART_LENGTH
    )
    lines = decode.unique_lines(
        parsed.select("source_file", "line_no", "file_usaf", "file_wban", "file_year", "report_type", "time")
    )
    minute = F.substring("time", 3, 2)
    minute = F.when(minute.rlike(r"^[0-9]{2}$"), minute.cast("int"))
    return lines.groupBy(
        *_station_keys(), F.col("file_year").alias("year"), "report_type", minute.alias("minute")
    ).agg(F.count(F.lit(1)).alias("n"))


def station_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions reported in the lines against each station's catalogue position."""
    t = Tables(spark, data_dir)
    parsed = decode.parse_lines(t.archive_lines).filter(
        (F.col("length") >= schemas.FIXED_PART_LENGTH)
        & fx.is_signed_int(F.col("latitude"))
        & fx.is_signed_int(F.col("longitude"))
    )
    lines = decode.unique_lines(
        parsed.select("source_file", "line_no", "file_usaf", "file_wban", "latitude", "longitude")
    ).select(
        *_station_keys(),
        (fx.signed_int(F.col("latitude")) / 1000.0).alias("rlat"),
        (fx.signed_int(F.col("longitude")) / 1000.0).alias("rlon"),
    )
    cat = t.station_catalog.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "usaf", "wban", "lat", "lon"
    )
    df = lines.join(cat, ["usaf", "wban"], "inner")
    offset = F.greatest(F.abs(F.col("rlat") - F.col("lat")), F.abs(F.col("rlon") - F.col("lon")))
    agg = df.groupBy("usaf", "wban").agg(
        F.count_distinct("rlat", "rlon").alias("n_positions"), F.max(offset).alias("max_offset_deg")
    )
    return agg.withColumn("moved", F.col("max_offset_deg") > 0.01)


def approx_daily_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct stations reporting on each UTC date (HyperLogLog++)."""
    parsed = decode.parse_lines(Tables(spark, data_dir).archive_lines).filter(
        (F.col("length") >= schemas.FIXED_PART_LENGTH) & F.col("obs_date").isNotNull()
    )
    station = F.concat_ws("-", "file_usaf", "file_wban")
    # Retried copies repeat a station on its date, which a distinct-count sketch ignores.
    return parsed.groupBy(F.col("obs_date").alias("date")).agg(
        F.approx_count_distinct(station, 0.01).alias("approx_stations")
    )


def approx_distinct_reports_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row counts and approximate distinct report texts per station-year."""
    lines = Tables(spark, data_dir).archive_lines
    return lines.groupBy(
        fx.file_usaf(F.col("source_file")).alias("usaf"),
        fx.file_wban(F.col("source_file")).alias("wban"),
        fx.file_year(F.col("source_file")).alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("record", 0.01).alias("approx_distinct"),
    )


def approx_median_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of loader lag per station."""
    parsed = decode.parse_lines(Tables(spark, data_dir).archive_lines).filter(F.col("clean_ok"))
    lines = decode.unique_lines(
        parsed.select("source_file", "line_no", "file_usaf", "file_wban", "obs_time", "loaded_at")
    )
    lag = tc.minutes_between_exact(F.col("obs_time"), F.col("loaded_at"))
    q = F.percentile_approx(lag, [0.5, 0.99], 10000)
    return (
        lines.groupBy(*_station_keys())
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "usaf",
            "wban",
            "n",
            F.col("_q")[0].alias("median_lag_min"),
            F.col("_q")[1].alias("p99_lag_min"),
        )
    )


def published_hour_restatements(
    spark: SparkSession, data_dir: str, published_at: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Hourly means that lines loaded since ``published_at`` have added, removed or changed.

    Each distinct report remembers whether it was there at publication, so the archive is
    decoded once for both tables.
    """
    t = Tables(spark, data_dir)
    then = F.coalesce(F.col("loaded_at") < F.lit(published_at).cast("timestamp_ntz"), F.lit(False))
    rows = cl.clean_rows(cl.station_lines(t.archive_lines, _destinations(t)), then.alias("published"))
    reports = rows.groupBy("usaf", "wban", *schemas.CLEAN_COLUMNS).agg(F.max("published").alias("published"))
    keys = ["date", "icao", "time_utc"]
    # Both tables read the flag, so that Spark plans one aggregate of the reports for them.
    old = sm.hourly_means(cl.keep_last_station(reports.filter(F.col("published"))), skip_nulls=True)
    new = sm.hourly_means(cl.keep_last_station(reports.filter(F.col("published").isNotNull())), skip_nulls=True)
    both = old.select(*keys, F.struct(*schemas.HOURLY_MEASURES).alias("old")).join(
        new.select(*keys, F.struct(*schemas.HOURLY_MEASURES).alias("new")), keys, "full"
    )
    differs = [(~F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}"))).cast("int") for m in schemas.HOURLY_MEASURES]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        *keys,
        change.alias("change"),
        sum(differs[1:], differs[0]).alias("n_measures"),
        F.col("old.temperature_c").alias("published_c"),
        F.col("new.temperature_c").alias("current_c"),
    ).filter((F.col("change") != "changed") | (F.col("n_measures") > 0))
