degree AS (
    SELECT date, icao, (min_temperature + max_temperature) / 2 AS mean_c,
        greatest(0.0, 18 - (min_temperature + max_temperature) / 2) AS hdd,
        greatest(0.0, (min_temperature + max_temperature) / 2 - 18) AS cdd
    FROM merged WHERE min_temperature IS NOT NULL AND max_temperature IS NOT NULL
)
