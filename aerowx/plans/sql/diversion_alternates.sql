WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{category}},
airports AS (
    SELECT icao, radians(avg(lat)) AS lat, radians(avg(lon)) AS lon FROM dest
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND icao IN (SELECT icao FROM categorised) GROUP BY icao
),
compared AS (
    SELECT a.icao, b.icao AS alternate_icao,
        2 * 6371.0088 * asin(least(1.0, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km
    FROM airports a JOIN airports b ON a.icao <> b.icao
),
nearest AS (SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY icao ORDER BY distance_km, alternate_icao) <= 5)
SELECT n.icao, n.alternate_icao, n.distance_km, count(t.icao) AS n_low_hours,
    count(t.icao) FILTER (t.category IN ('VFR', 'MVFR')) AS n_usable, n_usable / nullif(n_low_hours, 0) AS usable_share
FROM nearest n
LEFT JOIN categorised h ON h.icao = n.icao AND h.category IN ('IFR', 'LIFR')
LEFT JOIN categorised t ON t.icao = n.alternate_icao AND t.date = h.date AND t.time_utc = h.time_utc
GROUP BY n.icao, n.alternate_icao, n.distance_km
