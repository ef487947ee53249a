WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}},
m AS (
    SELECT icao, CAST(month(date) AS INTEGER) AS month,
        avg(CASE WHEN year(date) = 2023 THEN temperature_c END) AS mean_2023,
        avg(CASE WHEN year(date) = 2024 THEN temperature_c END) AS mean_2024
    FROM lenient WHERE temperature_c IS NOT NULL GROUP BY ALL
)
SELECT icao, month, mean_2023, mean_2024, mean_2024 - mean_2023 AS change_c FROM m
WHERE mean_2023 IS NOT NULL AND mean_2024 IS NOT NULL
