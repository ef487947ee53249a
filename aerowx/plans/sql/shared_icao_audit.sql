WITH {{parsed}}, {{dest}}, {{rows}},
per_station AS (
    SELECT icao, year, usaf, wban, count(DISTINCT (source_file, line_no)) AS n FROM station_rows GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY icao, year ORDER BY usaf DESC, wban DESC) AS rk,
           count(*) OVER (PARTITION BY icao, year) AS n_stations, sum(n) OVER (PARTITION BY icao, year) AS total
    FROM per_station
)
SELECT icao, year, n_stations, usaf AS kept_usaf, wban AS kept_wban, total - n AS dropped_rows
FROM ranked WHERE rk = 1 AND n_stations >= 2
