WITH listed AS (
    SELECT airport_code, trim(airport_code) AS trimmed, count(*) AS n_rows FROM airport_list GROUP BY airport_code
),
codes AS (SELECT trim(code) AS trimmed, icao FROM airport_codes),
per_code AS (SELECT trimmed, count(*) AS n_match, count(DISTINCT icao) AS n_icao FROM codes GROUP BY trimmed),
usable AS (SELECT DISTINCT icao FROM station_catalog WHERE usaf <> '999999' AND wban <> '99999'),
with_station AS (SELECT DISTINCT c.trimmed FROM codes c JOIN usable u ON c.icao = u.icao)
SELECT l.airport_code, l.trimmed, l.n_rows, coalesce(p.n_icao, 0) AS n_icao,
    CASE WHEN l.airport_code IS NULL THEN 'null_code'
         WHEN p.n_match IS NULL THEN 'not_in_airport_codes'
         WHEN p.n_icao = 0 THEN 'no_icao'
         WHEN l.trimmed NOT IN (SELECT trimmed FROM with_station) THEN 'no_station'
         ELSE 'ok' END AS problem
FROM listed l LEFT JOIN per_code p ON l.trimmed = p.trimmed
