"""Climate and operations tables derived from the hourly and daily weather.

Hourly and daily tables have at most one row per airport and hour (or day), so their size
is bounded by the calendar, not by the number of reports; windows partitioned by airport
over them stay small however large the archive grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.functions import fields as fx
from aerowx.functions import rounding
from aerowx.functions import timecols as tc
from aerowx.operators import clean as cl
from aerowx.operators import stations as st
from aerowx.operators import summaries as sm
from aerowx.plans import core
from aerowx.schemas import WIND_DIRECTION_SENTINEL
from aerowx.session import stored
from aerowx.sources.tables import Tables


def _hour_start(df: DataFrame) -> Column:
    return tc.hour_timestamp(F.col("date"), F.substring("time_utc", 1, 2).try_cast("int"))


def relative_humidity(t: Column, d: Column) -> Column:
    """Relative humidity in percent from temperature and dew point (Magnus form), uncapped."""
    return F.lit(100.0) * F.exp(F.lit(17.625) * d / (F.lit(243.04) + d)) / F.exp(
        F.lit(17.625) * t / (F.lit(243.04) + t)
    )


def relative_humidity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly relative humidity per airport from the mean temperature and dew point."""
    h = core.hourly_weather(spark, data_dir).filter(
        F.col("temperature_c").isNotNull() & F.col("dewpoint_c").isNotNull()
    )
    rh = relative_humidity(F.col("temperature_c"), F.col("dewpoint_c"))
    # The ratio exceeds 1 exactly when the dew point exceeds the temperature (the exponent
    # rises with its argument); comparing the inputs avoids rounding noise at 100 %.
    return h.select(
        "date",
        "icao",
        "time_utc",
        rh.alias("rh_percent"),
        (F.col("dewpoint_c") > F.col("temperature_c")).alias("supersaturated"),
    )


def flight_category(ceiling_m: Column, visibility_m: Column) -> Column:
    """VFR, MVFR, IFR or LIFR from ceiling and visibility in metres; null means unlimited."""
    c = F.coalesce(ceiling_m, F.lit(float("inf")))
    v = F.coalesce(visibility_m, F.lit(float("inf")))
    return (
        F.when((c < 152.4) | (v < 1609.344), "LIFR")
        .when((c < 304.8) | (v < 4828.032), "IFR")
        .when((c <= 914.4) | (v <= 8046.72), "MVFR")
        .otherwise("VFR")
    )


def categorised(hourly: DataFrame) -> DataFrame:
    """Hourly means with their flight ``category``."""
    # The hourly ceiling and visibility carry the legacy tables' division by 10.
    return hourly.withColumn(
        "category", flight_category(F.col("ceiling_height_m") * 10, F.col("visibility_m") * 10)
    )


def flight_category_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight category of each airport-hour from the mean ceiling and visibility."""
    hourly = core.hourly_weather_lenient(spark, data_dir)
    return categorised(hourly).select("date", "icao", "time_utc", "category")


def ifr_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument-condition hours per airport and UTC month."""
    c = categorised(core.hourly_weather_lenient(spark, data_dir))
    ifr = F.col("category").isin("IFR", "LIFR")
    return (
        c.groupBy("icao", tc.month_start(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.sum(ifr.cast("bigint")).alias("n_ifr"),
            F.sum((F.col("category") == "LIFR").cast("bigint")).alias("n_lifr"),
        )
        .withColumn("ifr_share", F.col("n_ifr") / F.col("n_hours"))
    )


def degree_days_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days (base 18 °C) per airport and local day."""
    d = core.daily_weather_merged(spark, data_dir).filter(
        F.col("min_temperature").isNotNull() & F.col("max_temperature").isNotNull()
    )
    mean = (F.col("min_temperature") + F.col("max_temperature")) / 2
    return d.select(
        "date",
        "icao",
        mean.alias("mean_c"),
        F.greatest(F.lit(0.0), F.lit(18.0) - mean).alias("hdd"),
        F.greatest(F.lit(0.0), mean - F.lit(18.0)).alias("cdd"),
    )


def degree_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly degree-day totals per airport, with the days behind them."""
    d = degree_days_daily(spark, data_dir)
    month = tc.month_start(F.col("date"))
    agg = d.groupBy("icao", month.alias("month")).agg(
        F.sum("hdd").alias("hdd_total"), F.sum("cdd").alias("cdd_total"), F.count(F.lit(1)).alias("n_days")
    )
    return agg.withColumn(
        "complete", F.col("n_days") == F.dayofmonth(F.last_day("month"))
    )


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate table per airport from the daily extremes."""
    d = core.daily_weather_merged(spark, data_dir)
    return d.groupBy("icao", tc.month_start(F.col("date")).alias("month")).agg(
        F.avg("max_temperature").alias("mean_max_c"),
        F.avg("min_temperature").alias("mean_min_c"),
        F.max("max_temperature").alias("abs_max_c"),
        F.min("min_temperature").alias("abs_min_c"),
        F.max("max_wind_speed").alias("max_wind_ms"),
        F.sum((F.col("max_precip_mm") > 0).cast("bigint")).alias("wet_days"),
        F.count(F.lit(1)).alias("n_days"),
    ).select(
        "icao", "month", "mean_max_c", "mean_min_c", "abs_max_c", "abs_min_c", "max_wind_ms",
        F.coalesce("wet_days", F.lit(0)).cast("bigint").alias("wet_days"), "n_days",
    )


def _local_hourly(spark: SparkSession, data_dir: str, hourly: DataFrame) -> DataFrame:
    """Hourly rows of airports with exactly one zone, with their IANA local time."""
    t = Tables(spark, data_dir)
    stations = st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)
    zones = st.single_zone_per_icao(stations)
    df = hourly.withColumn("utc_date_time", _hour_start(hourly)).join(zones, "icao", "inner")
    return df.withColumn("local_date_time", tc.utc_to_local(F.col("utc_date_time"), F.col("timezone")))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature by airport, calendar month and local hour of day."""
    h = core.hourly_weather_lenient(spark, data_dir).filter(F.col("temperature_c").isNotNull())
    local = _local_hourly(spark, data_dir, h)
    return local.groupBy(
        "icao",
        F.month("local_date_time").alias("month"),
        F.hour("local_date_time").alias("local_hour"),
    ).agg(F.avg("temperature_c").alias("mean_temp_c"), F.count(F.lit(1)).alias("n_hours"))


def airport_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per airport and local day: extremes, humidity, IFR hours and wet hours.

    The extremes come from all stations and the hours from the kept one, so the stations' clean
    reports are stored once and both are made from them. Humidity counts for hours in which no
    report lacks temperature or dew point.
    """
    t = Tables(spark, data_dir)
    stations = st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)
    reports = stored(cl.station_reports(t.archive_lines, stations), "station_reports")
    daily = core.daily_merged_from(reports, stations).select("date", "icao", "min_temperature", "max_temperature")
    hourly = sm.hourly_means(cl.keep_last_station(reports), skip_nulls=True, complete=["temperature_c", "dewpoint_c"])
    humid = F.col("temperature_c_complete") & F.col("dewpoint_c_complete")
    rh = F.when(humid, relative_humidity(F.col("temperature_c"), F.col("dewpoint_c")))
    local = _local_hourly(spark, data_dir, categorised(hourly).withColumn("rh_percent", rh))
    per_day = local.groupBy("icao", F.to_date("local_date_time").alias("date")).agg(
        F.avg("rh_percent").alias("mean_rh"),
        F.sum(F.col("category").isin("IFR", "LIFR").cast("bigint")).alias("ifr_hours"),
        F.sum(F.coalesce(F.col("precip_mm") > 0, F.lit(False)).cast("bigint")).alias("wet_hours"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    single = st.single_zone_per_icao(stations).select("icao", F.lit(True).alias("_one_zone"))
    df = daily.join(per_day, ["date", "icao"], "left").join(single, "icao", "left")
    one = F.col("_one_zone").isNotNull()
    return df.select(
        "date",
        "icao",
        "min_temperature",
        "max_temperature",
        F.when(one, F.col("mean_rh")).alias("mean_rh"),
        *[
            F.when(one, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
            for c in ("ifr_hours", "wet_hours", "n_hours")
        ],
    )


def sky_cover_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reports per sky-cover code for each airport and UTC month."""
    # Missing codes are dropped by their count of 0: a filter on the reports would reach only one
    # of the two readers of the clean rows, and the archive would be decoded for each.
    per_code = core.clean_observations(spark, data_dir).groupBy(
        "icao", tc.month_start(F.col("date")).alias("month"), F.col("sky_cover_percent").cast("int").alias("code")
    ).agg(F.count("sky_cover_percent").alias("n")).filter(F.col("n") > 0)
    total = F.sum("n").over(Window.partitionBy("icao", "month"))
    return per_code.withColumn("share", F.col("n") / total)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint distribution of wind direction sector and speed class per airport."""
    t = Tables(spark, data_dir)
    stations = st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)
    lines = cl.station_lines(t.archive_lines, stations).filter(F.col("clean_ok"))
    typed = lines.select(
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        F.col("obs_date").alias("date"),
        "time",
        "icao",
        F.col("file_year").alias("year"),
        F.nullif(fx.signed_int(F.col("wind_direction")), F.lit(WIND_DIRECTION_SENTINEL).cast("bigint"))
        .cast("double")
        .alias("direction"),
        *[v.alias(k) for k, v in cl.measure_columns().items()],
    )
    distinct = typed.distinct()
    kept = cl.keep_last_station(distinct)
    d, s = F.col("direction"), F.col("wind_speed")
    calm = d.isNull() | s.isNull() | ((d == 0) & (s == 0))
    sector = F.floor(F.pmod(d + 11.25, F.lit(360.0)) / 22.5).cast("int")
    speed_class = (
        F.when(s < 2, 0).when(s < 5, 1).when(s < 10, 2).otherwise(3)
    )
    return kept.groupBy(
        "icao",
        F.when(calm, -1).otherwise(sector).alias("sector"),
        F.when(calm, -1).otherwise(speed_class).alias("speed_class"),
    ).agg(F.count(F.lit(1)).alias("n"))


def year_over_year_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in monthly mean temperature per airport from 2023 to 2024."""
    h = core.hourly_weather_lenient(spark, data_dir).filter(F.col("temperature_c").isNotNull())
    y = F.year("date")
    agg = h.groupBy("icao", F.month("date").alias("month")).agg(
        F.avg(F.when(y == 2023, F.col("temperature_c"))).alias("mean_2023"),
        F.avg(F.when(y == 2024, F.col("temperature_c"))).alias("mean_2024"),
    )
    return agg.filter(F.col("mean_2023").isNotNull() & F.col("mean_2024").isNotNull()).withColumn(
        "change_c", F.col("mean_2024") - F.col("mean_2023")
    )


def hottest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest local days per airport."""
    d = core.daily_weather_merged(spark, data_dir).filter(F.col("max_temperature").isNotNull())
    w = Window.partitionBy("icao").orderBy(F.desc("max_temperature"), "date")
    return (
        d.select("icao", "date", "max_temperature", F.row_number().over(w).cast("int").alias("rank"))
        .filter(F.col("rank") <= 10)
        .select("icao", "rank", "date", "max_temperature")
    )


def monthly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record high and low temperature per airport and calendar month, with the first day."""
    d = core.daily_weather_merged(spark, data_dir)
    # The smallest (-max, date) gives the highest maximum and its earliest date; the
    # smallest (min, date) the lowest minimum and its earliest date. Nulls are skipped.
    hi = F.when(F.col("max_temperature").isNotNull(), F.struct((-F.col("max_temperature")).alias("v"), "date"))
    lo = F.when(F.col("min_temperature").isNotNull(), F.struct(F.col("min_temperature").alias("v"), "date"))
    agg = d.groupBy("icao", F.month("date").alias("month")).agg(
        F.min(hi).alias("_hi"), F.min(lo).alias("_lo")
    )
    agg = agg.filter(F.col("_hi").isNotNull() | F.col("_lo").isNotNull())
    return agg.select(
        "icao",
        "month",
        (-F.col("_hi.v")).alias("record_high"),
        F.col("_hi.date").alias("record_high_date"),
        F.col("_lo.v").alias("record_low"),
        F.col("_lo.date").alias("record_low_date"),
    )


def freeze_thaw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze-thaw and frost days per airport and local month."""
    d = core.daily_weather_merged(spark, data_dir).filter(
        F.col("min_temperature").isNotNull() & F.col("max_temperature").isNotNull()
    )
    return d.groupBy("icao", tc.month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(((F.col("min_temperature") < 0) & (F.col("max_temperature") > 0)).cast("bigint")).alias(
            "n_freeze_thaw"
        ),
        F.sum((F.col("min_temperature") < 0).cast("bigint")).alias("n_frost"),
    )


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive local days with a maximum of at least 32 °C."""
    d = core.daily_weather_merged(spark, data_dir).filter(F.col("max_temperature") >= 32)
    # Consecutive dates share date minus their rank within the airport (gaps and islands).
    w = Window.partitionBy("icao").orderBy("date")
    islands = d.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w)))
    runs = islands.groupBy("icao", "_grp").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("max_temperature").alias("peak_c"),
    )
    return runs.filter(F.col("n_days") >= 3).select("icao", "start_date", "end_date", "n_days", "peak_c")


def dst_mode_difference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows whose fixed-date local time differs from the zone-rule local time."""
    fixed = core.hourly_weather_local(spark, data_dir).filter(F.col("timezone").isNotNull())
    df = fixed.withColumn("iana_local", tc.utc_to_local(F.col("utc_date_time"), F.col("timezone")))
    diff = df.filter(
        F.col("local_date_time").isNull() | (F.col("local_date_time") != F.col("iana_local"))
    )
    return diff.select(
        "icao",
        "utc_date_time",
        "timezone",
        "local_date_time",
        "iana_local",
        tc.minutes_between(F.col("iana_local"), F.col("local_date_time")).cast("int").alias("diff_min"),
    )


def approx_monthly_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per airport and UTC month."""
    c = core.clean_observations(spark, data_dir)
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], 10000)
    return (
        c.groupBy("icao", tc.month_start(F.col("date")).alias("month"))
        .agg(F.count("temperature").alias("n"), q.alias("_q"))
        .filter(F.col("n") > 0)
        .select("icao", "month", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def present_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with thunder, fog or freezing conditions in report remarks, per airport and month."""
    t = Tables(spark, data_dir)
    stations = st.destination_stations(t.airport_list, t.airport_codes, t.station_catalog, t.zone_boxes)
    lines = cl.station_lines(t.archive_lines, stations).filter(F.col("clean_ok"))
    rows = lines.select(
        F.col("file_usaf").alias("usaf"),
        F.col("file_wban").alias("wban"),
        "icao",
        F.col("file_year").alias("year"),
        F.col("obs_date").alias("date"),
        F.substring("time", 1, 2).cast("int").alias("hour"),
        F.split(F.coalesce(F.col("remark"), F.lit("")), " ").alias("tokens"),
    )
    station_hour = ["usaf", "wban", "icao", "year", "date", "hour"]
    flags = rows.select(
        *station_hour,
        F.exists("tokens", lambda x: x.contains("TS")).alias("thunder"),
        F.exists("tokens", lambda x: x.isin("FG", "BCFG", "FZFG")).alias("fog"),
        F.exists("tokens", lambda x: x.startswith("FZ") | x.startswith("-FZ")).alias("freezing"),
    )
    per_station = flags.groupBy(*station_hour).agg(
        F.max(F.col("thunder").cast("int")).alias("t"),
        F.max(F.col("fog").cast("int")).alias("f"),
        F.max(F.col("freezing").cast("int")).alias("z"),
    )
    # The last station of an airport and year counts; a window over station-hours finds it in one pass.
    station = F.struct("usaf", "wban")
    last = F.max(station).over(Window.partitionBy("icao", "year"))
    kept = per_station.withColumn("_kept", station == last).filter("_kept")
    # An hour can stand in the files of two years, which may keep different stations.
    hours = kept.groupBy("icao", "date", "hour").agg(
        *[F.max(c).alias(c) for c in ("t", "f", "z")]
    )
    return hours.groupBy("icao", tc.month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("t").cast("bigint").alias("hours_thunder"),
        F.sum("f").cast("bigint").alias("hours_fog"),
        F.sum("z").cast("bigint").alias("hours_freezing"),
    )


def daily_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation per station and local day, each hour counted once.

    Only amounts over one hour count, since longer periods overlap them. Of several reports in
    an hour the greatest amount stands, so repeated reports change nothing.
    """
    stations = core.destination_stations(spark, data_dir)
    lines = cl.station_lines(Tables(spark, data_dir).archive_lines, stations)
    amounts = cl.clean_rows(lines.filter(F.col("AA1_period") == "01")).filter(F.col("precip_mm").isNotNull())
    hourly = amounts.groupBy("usaf", "wban", "icao", "date", fx.hour_of(F.col("time")).alias("hour")).agg(
        F.max(rounding.tenths(F.col("precip_mm"))).alias("tenths")
    )
    zones = stations.select("usaf", "wban", "timezone").filter(F.col("timezone").isNotNull())
    start = tc.utc_to_local(tc.hour_timestamp(F.col("date"), F.col("hour")), F.col("timezone"))
    return (
        hourly.join(zones, ["usaf", "wban"])
        .withColumn("date", F.to_date(start))
        .groupBy("usaf", "wban", "icao", "date")
        .agg(
            (F.sum("tenths") / 10).alias("total_mm"),
            (F.max("tenths") / 10).alias("max_hour_mm"),
            F.count(F.lit(1)).alias("n_hours"),
            F.count_if(F.col("tenths") > 0).alias("wet_hours"),
        )
    )
