pairs AS (SELECT DISTINCT icao, timezone FROM dest),
hourly_ts AS (
    SELECT *, CAST(date AS TIMESTAMP) + to_hours(CAST(substr(time_utc, 1, 2) AS INTEGER)) AS utc_date_time,
        ((date BETWEEN DATE '2023-03-12' AND DATE '2023-11-05') OR (date BETWEEN DATE '2024-03-10' AND DATE '2024-11-03')) AS fixed_dst
    FROM hourly
)
