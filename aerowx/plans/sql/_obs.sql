obs AS (
    SELECT *, CAST(date AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 3, 2) AS INTEGER)) AS obs_time
    FROM clean
)
