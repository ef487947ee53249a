std_offsets AS (
    SELECT tz, year(d) AS yr,
        min(epoch(timezone(tz, d AT TIME ZONE 'UTC') - d) / 60) AS std_min
    FROM (SELECT DISTINCT timezone AS tz FROM dest WHERE timezone IS NOT NULL) z,
         generate_series(TIMESTAMP '2022-01-01 12:00:00', TIMESTAMP '2025-12-31 12:00:00', INTERVAL 1 DAY) g(d)
    GROUP BY ALL
)
