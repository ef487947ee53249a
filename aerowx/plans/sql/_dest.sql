req_codes AS (
    SELECT DISTINCT trim(airport_code) AS code FROM airport_list WHERE airport_code IS NOT NULL
),
req_icao AS (
    SELECT DISTINCT icao FROM airport_codes
    WHERE icao IS NOT NULL AND trim(code) IN (SELECT code FROM req_codes)
),
sel_stations AS (
    SELECT usaf, wban, station_name, icao, lat, lon FROM station_catalog
    WHERE usaf <> '999999' AND wban <> '99999' AND icao IN (SELECT icao FROM req_icao)
),
zone_hits AS (
    SELECT s.usaf, s.wban, b.tz_name,
           row_number() OVER (PARTITION BY s.usaf, s.wban ORDER BY b.priority, b.tz_name) AS rn
    FROM sel_stations s JOIN zone_boxes b
      ON s.lat >= b.lat_min AND s.lat < b.lat_max AND s.lon >= b.lon_min AND s.lon < b.lon_max
),
dest AS (
    SELECT s.usaf, s.wban, s.station_name, s.icao, s.lat, s.lon, z.tz_name AS timezone
    FROM sel_stations s LEFT JOIN zone_hits z ON s.usaf = z.usaf AND s.wban = z.wban AND z.rn = 1
)
