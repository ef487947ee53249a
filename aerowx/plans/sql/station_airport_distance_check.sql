WITH {{dest}},
p AS (SELECT d.usaf, d.wban, d.icao, a.code, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(a.latitude - d.lat) / 2), 2) + cos(radians(d.lat)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - d.lon) / 2), 2)))) AS distance_km
      FROM dest d JOIN airport_codes a ON d.icao = a.icao WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL)
SELECT usaf, wban, icao, code, distance_km, distance_km > 10 AS far FROM p
