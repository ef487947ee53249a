WITH offs AS (
    SELECT DISTINCT tz_name, epoch(timezone(tz_name, t AT TIME ZONE 'UTC') - t) / 60 AS m
    FROM (SELECT DISTINCT tz_name FROM zone_boxes) z,
         generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR) g(t)
)
SELECT tz_name, m > min(m) OVER (PARTITION BY tz_name) AS is_dst, m / 60.0 AS utc_offset_h FROM offs
