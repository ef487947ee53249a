WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{lenient_start}}
SELECT icao, hour_start,
    avg(temperature_c) OVER w AS mean_24h, count(temperature_c) OVER w AS n_24h
FROM lstart
WINDOW w AS (PARTITION BY icao ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
