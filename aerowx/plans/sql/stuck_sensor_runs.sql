WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{lenient_start}},
s AS (
    SELECT icao, hour_start, temperature_c,
        CASE WHEN lag(hour_start) OVER w = hour_start - INTERVAL 1 HOUR AND lag(temperature_c) OVER w = temperature_c THEN 0 ELSE 1 END AS new_run
    FROM lstart WHERE temperature_c IS NOT NULL
    WINDOW w AS (PARTITION BY icao ORDER BY hour_start)
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY icao ORDER BY hour_start) AS run FROM s)
SELECT icao, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS n_hours, min(temperature_c) AS value
FROM r GROUP BY icao, run HAVING count(*) >= 6
