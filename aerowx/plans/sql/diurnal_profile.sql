WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{single_zone}},
loc AS (
    SELECT l.*, timezone(z.timezone, (CAST(l.date AS TIMESTAMP) + to_hours(CAST(substr(l.time_utc, 1, 2) AS INTEGER))) AT TIME ZONE 'UTC') AS lt
    FROM lenient l JOIN single_zone z ON l.icao = z.icao WHERE l.temperature_c IS NOT NULL
)
SELECT icao, CAST(month(lt) AS INTEGER) AS month, CAST(hour(lt) AS INTEGER) AS local_hour,
    avg(temperature_c) AS mean_temp_c, count(*) AS n_hours
FROM loc GROUP BY ALL
