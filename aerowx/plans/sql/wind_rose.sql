WITH {{parsed}}, {{dest}}, {{rows}},
wind AS (
    SELECT DISTINCT u.usaf, u.wban, c.obs_date AS date, c.time, u.icao, c.file_year AS year, r.temperature, r.temperature_dewpoint,
        r.wind_speed, r.ceiling_height, r.visibility_distance, r.air_pressure, r.precip_mm, r.sky_cover_percent,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.wind_direction, '[+-]?[0-9]+') THEN CAST(c.wind_direction AS BIGINT) END, 999) AS DOUBLE) AS direction
    FROM checked c JOIN units u ON c.file_usaf = u.usaf AND c.file_wban = u.wban AND c.file_year = u.year
    JOIN station_rows r ON r.source_file = c.source_file AND r.line_no = c.line_no
    WHERE c.clean_ok
),
kept AS (SELECT icao, year, max(usaf || '-' || wban) AS station FROM station_rows GROUP BY icao, year),
w AS (SELECT w.* FROM wind w JOIN kept k ON w.icao = k.icao AND w.year = k.year AND w.usaf || '-' || w.wban = k.station),
c AS (
    SELECT icao,
        (direction IS NULL OR wind_speed IS NULL OR (direction = 0 AND wind_speed = 0)) AS calm,
        CAST(floor(((direction + 11.25) - 360 * floor((direction + 11.25) / 360)) / 22.5) AS INTEGER) AS sector,
        CASE WHEN wind_speed < 2 THEN 0 WHEN wind_speed < 5 THEN 1 WHEN wind_speed < 10 THEN 2 ELSE 3 END AS speed_class
    FROM w
)
SELECT icao, CASE WHEN calm THEN -1 ELSE sector END AS sector, CASE WHEN calm THEN -1 ELSE speed_class END AS speed_class,
    count(*) AS n
FROM c GROUP BY ALL
