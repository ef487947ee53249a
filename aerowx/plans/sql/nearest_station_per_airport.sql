WITH a AS (SELECT code, icao, latitude AS lat, longitude AS lon FROM airport_codes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
rep AS (SELECT DISTINCT regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 1) AS usaf,
                        regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 2) AS wban FROM archive_lines),
s AS (SELECT c.usaf, c.wban, c.lat, c.lon FROM station_catalog c JOIN rep r ON c.usaf = r.usaf AND c.wban = r.wban
      WHERE c.usaf <> '999999' AND c.wban <> '99999' AND c.lat IS NOT NULL AND c.lon IS NOT NULL),
p AS (SELECT a.code, a.icao, s.usaf, s.wban, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(s.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2)))) AS distance_km,
        row_number() OVER (PARTITION BY a.code, a.icao ORDER BY 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(s.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2)))), s.usaf, s.wban) AS rk
      FROM a, s)
SELECT a.code, a.icao, p.usaf, p.wban, p.distance_km FROM a LEFT JOIN p ON a.code = p.code AND a.icao IS NOT DISTINCT FROM p.icao AND p.rk = 1
