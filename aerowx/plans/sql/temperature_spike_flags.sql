WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{obs}},
t AS (SELECT icao, obs_time, avg(temperature) AS temperature FROM obs WHERE temperature IS NOT NULL GROUP BY ALL),
p AS (
    SELECT *, lag(obs_time) OVER (PARTITION BY icao ORDER BY obs_time) AS pt,
        lag(temperature) OVER (PARTITION BY icao ORDER BY obs_time) AS previous
    FROM t
)
SELECT icao, obs_time, temperature, previous, temperature - previous AS delta FROM p
WHERE pt IS NOT NULL AND epoch(obs_time - pt) <= 7200 AND abs(temperature - previous) > 8
