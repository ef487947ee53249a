WITH a AS (SELECT code, icao, latitude AS lat, longitude AS lon FROM airport_codes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT usaf, wban, lat, lon FROM station_catalog WHERE usaf <> '999999' AND wban <> '99999' AND lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT a.code, a.icao, s.usaf, s.wban, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(s.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2)))) AS distance_km FROM a, s)
SELECT code, icao, usaf, wban, distance_km,
    CAST(row_number() OVER (PARTITION BY code, icao ORDER BY distance_km, usaf, wban) AS INTEGER) AS rank
FROM p WHERE distance_km <= 50
