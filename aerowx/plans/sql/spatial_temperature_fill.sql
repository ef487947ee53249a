WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{lenient}}, {{grid}}, {{lenient_start}}, {{neighbours}},
j AS (SELECT g.icao, g.hour_start, l.temperature_c AS t, 1.0 / pow(greatest(n.distance_km, 0.1), 2) AS w
      FROM grid_complete g JOIN nbrs n ON g.icao = n.icao
      JOIN lstart l ON l.icao = n.nbr AND l.hour_start = g.hour_start AND l.temperature_c IS NOT NULL
      WHERE g.temperature_c IS NULL)
SELECT icao, hour_start, sum(t * w) / sum(w) AS filled_c, count(*) AS n_sources FROM j GROUP BY ALL HAVING count(*) >= 2
