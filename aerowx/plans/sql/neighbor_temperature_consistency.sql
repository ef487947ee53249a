WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{neighbours}},
h AS (SELECT date, icao, time_utc, temperature_c FROM lenient WHERE temperature_c IS NOT NULL),
j AS (SELECT h.date, h.icao, h.time_utc, h.temperature_c, o.temperature_c AS t
      FROM h JOIN nbrs n ON h.icao = n.icao JOIN h o ON o.icao = n.nbr AND o.date = h.date AND o.time_utc = h.time_utc),
g AS (SELECT date, icao, time_utc, min(temperature_c) AS temperature_c, count(*) AS n_neighbors, median(t) AS neighbor_median
      FROM j GROUP BY ALL)
SELECT date, icao, time_utc, n_neighbors, neighbor_median, temperature_c - neighbor_median AS departure,
    abs(temperature_c - neighbor_median) > 10 AS suspect
FROM g WHERE n_neighbors >= 3
