WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}}
SELECT icao, CAST(date_trunc('month', date) AS DATE) AS month, avg(max_temperature) AS mean_max_c,
    avg(min_temperature) AS mean_min_c, max(max_temperature) AS abs_max_c, min(min_temperature) AS abs_min_c,
    max(max_wind_speed) AS max_wind_ms, sum(CASE WHEN max_precip_mm > 0 THEN 1 ELSE 0 END) AS wet_days, count(*) AS n_days
FROM merged GROUP BY ALL
