hstart AS (
    SELECT *, CAST(date AS TIMESTAMP) + to_hours(CAST(substr(time_utc, 1, 2) AS INTEGER)) AS hour_start FROM hourly
),
grid AS (
    SELECT icao, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hstart GROUP BY icao
),
grid_complete AS (
    SELECT g.icao, g.hour_start, h.icao IS NOT NULL AS has_data, h.temperature_c
    FROM grid g LEFT JOIN hstart h ON g.icao = h.icao AND g.hour_start = h.hour_start
)
