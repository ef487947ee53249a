WITH {{parsed}},
lines AS (
    SELECT DISTINCT source_file, line_no, file_usaf AS usaf, file_wban AS wban,
        CAST(latitude AS BIGINT) / 1000.0 AS rlat, CAST(longitude AS BIGINT) / 1000.0 AS rlon
    FROM checked
    WHERE len >= 105 AND regexp_full_match(latitude, '[+-]?[0-9]+') AND regexp_full_match(longitude, '[+-]?[0-9]+')
)
SELECT l.usaf, l.wban, count(DISTINCT (rlat, rlon)) AS n_positions,
    max(greatest(abs(rlat - c.lat), abs(rlon - c.lon))) AS max_offset_deg,
    max(greatest(abs(rlat - c.lat), abs(rlon - c.lon))) > 0.01 AS moved
FROM lines l JOIN station_catalog c ON l.usaf = c.usaf AND l.wban = c.wban
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
GROUP BY l.usaf, l.wban
