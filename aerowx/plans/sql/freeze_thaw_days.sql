WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}}
SELECT icao, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
    sum(CASE WHEN min_temperature < 0 AND max_temperature > 0 THEN 1 ELSE 0 END) AS n_freeze_thaw,
    sum(CASE WHEN min_temperature < 0 THEN 1 ELSE 0 END) AS n_frost
FROM merged WHERE min_temperature IS NOT NULL AND max_temperature IS NOT NULL GROUP BY ALL
