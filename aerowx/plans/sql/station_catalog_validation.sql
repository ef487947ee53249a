WITH cat AS (SELECT usaf, wban, icao, lat, lon FROM station_catalog),
known AS (SELECT DISTINCT icao FROM airport_codes WHERE icao IS NOT NULL),
zoned AS (
    SELECT DISTINCT c.usaf, c.wban FROM cat c JOIN zone_boxes b
      ON c.lat >= b.lat_min AND c.lat < b.lat_max AND c.lon >= b.lon_min AND c.lon < b.lon_max
),
shared AS (
    SELECT icao FROM cat WHERE icao IS NOT NULL AND trim(icao) <> '' GROUP BY icao HAVING count(*) > 1
)
SELECT c.usaf, c.wban,
    coalesce(c.usaf = '999999' OR c.wban = '99999', false) AS placeholder_id,
    (c.icao IS NULL OR trim(c.icao) = '') AS no_icao,
    (NOT (c.icao IS NULL OR trim(c.icao) = '') AND c.icao NOT IN (SELECT icao FROM known)) AS unknown_icao,
    (c.lat IS NULL OR c.lon IS NULL) AS no_coordinates,
    (c.lat IS NOT NULL AND c.lon IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM zoned z WHERE z.usaf = c.usaf AND z.wban = c.wban)) AS no_zone,
    coalesce(c.icao IN (SELECT icao FROM shared), false) AS shared_icao
FROM cat c
