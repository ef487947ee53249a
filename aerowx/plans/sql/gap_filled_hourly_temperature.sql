WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{lenient}}, {{grid}}, {{lenient_start}},
g AS (
    SELECT gr.icao, gr.hour_start, l.temperature_c, epoch(gr.hour_start) / 3600 AS h
    FROM grid gr LEFT JOIN lstart l ON gr.icao = l.icao AND gr.hour_start = l.hour_start
),
nb AS (
    SELECT g.*,
        (SELECT max(k.h) FROM g k WHERE k.icao = g.icao AND k.temperature_c IS NOT NULL AND k.h BETWEEN g.h - 3 AND g.h - 1) AS ph,
        (SELECT min(k.h) FROM g k WHERE k.icao = g.icao AND k.temperature_c IS NOT NULL AND k.h BETWEEN g.h + 1 AND g.h + 3) AS nh
    FROM g
),
v AS (
    SELECT nb.*, p.temperature_c AS pt, n.temperature_c AS nt FROM nb
    LEFT JOIN g p ON p.icao = nb.icao AND p.h = nb.ph LEFT JOIN g n ON n.icao = nb.icao AND n.h = nb.nh
)
SELECT icao, hour_start,
    CASE WHEN temperature_c IS NOT NULL THEN temperature_c
         WHEN ph IS NOT NULL AND nh IS NOT NULL AND nh - ph <= 4 THEN pt + (nt - pt) * (h - ph) / (nh - ph) END AS temperature_c,
    (temperature_c IS NULL AND ph IS NOT NULL AND nh IS NOT NULL AND nh - ph <= 4) AS filled
FROM v
