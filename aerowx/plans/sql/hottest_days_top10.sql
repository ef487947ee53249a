WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}},
r AS (
    SELECT icao, CAST(row_number() OVER (PARTITION BY icao ORDER BY max_temperature DESC, date) AS INTEGER) AS rank,
        date, max_temperature
    FROM merged WHERE max_temperature IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
