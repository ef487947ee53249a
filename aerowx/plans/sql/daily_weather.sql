WITH {{parsed}}, {{dest}}, {{rows}},
pairs AS (SELECT DISTINCT icao, timezone FROM dest WHERE timezone IS NOT NULL),
offs AS (SELECT DISTINCT tz_name, is_dst, utc_offset_h FROM zone_offsets),
loc AS (
    SELECT r.*,
        CAST(CAST(r.date AS TIMESTAMP)
             + to_minutes(CAST(substr(r.time, 1, 2) AS INTEGER) * 60 + CAST(substr(r.time, 3, 2) AS INTEGER))
             + to_minutes(CAST(round(o.utc_offset_h * 60) AS INTEGER)) AS DATE) AS local_date
    FROM station_rows r
    JOIN pairs p ON r.icao = p.icao
    JOIN offs o ON o.tz_name = p.timezone
     AND o.is_dst = ((r.date BETWEEN DATE '2023-03-12' AND DATE '2023-11-05')
                     OR (r.date BETWEEN DATE '2024-03-10' AND DATE '2024-11-03'))
)
SELECT local_date AS date, icao, {{minmax}}
FROM loc GROUP BY usaf, wban, year, local_date, icao
