WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{obs}},
t AS (SELECT DISTINCT icao, obs_time FROM obs),
p AS (SELECT icao, lag(obs_time) OVER (PARTITION BY icao ORDER BY obs_time) AS gap_start, obs_time AS gap_end FROM t)
SELECT icao, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 180 * 60
