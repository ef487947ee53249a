lstart AS (
    SELECT *, CAST(date AS TIMESTAMP) + to_hours(CAST(substr(time_utc, 1, 2) AS INTEGER)) AS hour_start FROM lenient
)
