WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}},
per AS (
    SELECT icao, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sky_cover_percent AS INTEGER) AS code, count(*) AS n
    FROM clean WHERE sky_cover_percent IS NOT NULL GROUP BY ALL
)
SELECT icao, month, code, n, n / sum(n) OVER (PARTITION BY icao, month) AS share FROM per
