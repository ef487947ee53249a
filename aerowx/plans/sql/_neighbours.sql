pos AS (SELECT icao, avg(lat) AS lat, avg(lon) AS lon FROM dest WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY icao),
nbrs AS (SELECT a.icao, b.icao AS nbr, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km FROM pos a, pos b
         WHERE a.icao <> b.icao AND 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 150)