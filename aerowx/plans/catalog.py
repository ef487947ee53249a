"""Every named job of the library, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerowx.plans import audits, core, derived, models, series, spatial, storage, tables_run, upkeep
from aerowx.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (core, audits, derived, series, spatial, storage, tables_run, upkeep, streams, models)

JOB_NAMES = [
    # stations, decoding, cleaning, hourly and daily tables
    "destination_stations", "decode_archive_lines", "rejected_lines", "clean_observations",
    "clean_observations_pooled", "hourly_weather", "hourly_weather_lenient", "hourly_weather_local",
    "hourly_weather_local_iana", "daily_weather", "daily_weather_merged", "zone_offset_table",
    # audits
    "airport_list_validation", "station_catalog_validation", "archive_manifest_reconcile",
    "station_year_coverage", "sentinel_rate_report", "duplicate_report_audit", "late_arrival_report",
    "shared_icao_audit", "run_report", "busiest_stations_top20", "report_type_mix",
    "station_position_drift", "approx_daily_reporting_stations",
    "approx_distinct_reports_per_station_year", "approx_median_load_lag", "published_hour_restatements",
    # derived climate and operations tables
    "relative_humidity_hourly", "flight_category_hourly", "ifr_hours_monthly", "degree_days_daily",
    "degree_days_monthly", "monthly_climate_summary", "diurnal_profile", "airport_day_summary",
    "sky_cover_distribution", "wind_rose", "year_over_year_monthly_change", "hottest_days_top10",
    "monthly_records", "freeze_thaw_days", "heat_wave_runs", "dst_mode_difference_audit",
    "approx_monthly_temperature_percentiles", "present_weather_hours", "daily_precipitation_totals",
    # time series
    "latest_observation_per_airport", "report_gaps", "hourly_grid_complete",
    "gap_filled_hourly_temperature", "rolling_24h_mean_temperature", "temperature_spike_flags",
    "stuck_sensor_runs", "pressure_tendency_3h", "asof_weather_half_hourly", "similar_weather_days",
    # spatial
    "stations_within_radius", "nearest_station_per_airport", "station_airport_distance_check",
    "neighbor_temperature_consistency", "spatial_temperature_fill", "station_identity_groups",
    "diversion_alternates", "airport_weather_nearby", "low_weather_events",
    # stored tables
    "hourly_from_station_files", "incremental_clean_load", "apply_report_corrections", "weather_tables_run", "hourly_weather_upkeep",
    # streaming
    "stream_ingest_archive", "stream_late_line_quarantine", "stream_loader_lag_by_hour",
    "stream_daily_extremes", "stream_hourly_weather", "stream_current_conditions",
    "stream_station_silence_alerts", "stream_hourly_weather_watermarked",
    # models
    "temperature_imputation_model", "next_hour_ifr_model", "climate_clusters", "sensor_anomaly_scores",
    "forecast_hourly_temperature",
]


def _resolve(name: str) -> Job:
    for mod in _MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


JOBS: dict[str, Job] = {name: _resolve(name) for name in JOB_NAMES}
