WITH {{parsed}}, {{good}},
lagged AS (SELECT *, epoch_us(loaded_at - obs_time) / 60000000.0 AS lag FROM good)
SELECT file_usaf AS usaf, file_wban AS wban, CAST(date_trunc('month', obs_date) AS DATE) AS obs_month,
    count(*) AS n_reports, sum(CASE WHEN lag > 60 THEN 1 ELSE 0 END) AS n_late_1h,
    sum(CASE WHEN lag > 1440 THEN 1 ELSE 0 END) AS n_late_1d, max(lag) AS max_lag_min,
    sum(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS n_early
FROM lagged GROUP BY ALL
