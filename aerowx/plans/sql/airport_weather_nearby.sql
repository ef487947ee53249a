WITH {{parsed}},
airports AS (
    SELECT trim(code) AS code, icao, radians(latitude) AS lat, radians(longitude) AS lon FROM airport_codes
    WHERE trim(code) IN (SELECT trim(airport_code) FROM airport_list WHERE airport_code IS NOT NULL)
),
stations AS (
    SELECT usaf, wban, icao, radians(lat) AS lat, radians(lon) AS lon FROM station_catalog
    WHERE usaf <> '999999' AND wban <> '99999' AND lat IS NOT NULL AND lon IS NOT NULL
),
near AS (
    SELECT a.code, s.usaf, s.wban, s.icao,
        min(2 * 6371.0088 * asin(least(1.0, sqrt(sin((s.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(s.lat) * sin((s.lon - a.lon) / 2) ** 2)))) AS distance_km
    FROM airports a CROSS JOIN stations s GROUP BY ALL HAVING distance_km <= 50
),
dest AS (SELECT DISTINCT usaf, wban, usaf || '-' || wban AS icao FROM near),
{{rows}}, {{clean}}, {{lenient}}
SELECT n.code, l.date, l.time_utc, n.usaf, n.wban, n.distance_km,
    EXISTS (SELECT 1 FROM airports a WHERE a.code = n.code AND a.icao = n.icao) AS own_station,
    l.* EXCLUDE (date, icao, time_utc)
FROM near n JOIN lenient l ON l.icao = n.usaf || '-' || n.wban
QUALIFY row_number() OVER (PARTITION BY n.code, l.date, l.time_utc ORDER BY n.distance_km, n.usaf, n.wban) = 1
