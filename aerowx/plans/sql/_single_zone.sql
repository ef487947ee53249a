single_zone AS (
    SELECT icao, max(timezone) AS timezone FROM dest GROUP BY icao HAVING count(DISTINCT timezone) = 1
)
