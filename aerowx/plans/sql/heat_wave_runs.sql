WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}},
hot AS (
    SELECT icao, date, max_temperature,
        date - CAST(row_number() OVER (PARTITION BY icao ORDER BY date) AS INTEGER) AS grp
    FROM merged WHERE max_temperature >= 32
)
SELECT icao, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(max_temperature) AS peak_c
FROM hot GROUP BY icao, grp HAVING count(*) >= 3
