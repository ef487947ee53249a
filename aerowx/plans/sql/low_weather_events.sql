WITH RECURSIVE {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{category}},
low AS (
    SELECT icao, category, CAST(date AS TIMESTAMP) + to_hours(CAST(substr(time_utc, 1, 2) AS INTEGER)) AS hour
    FROM categorised WHERE category IN ('IFR', 'LIFR')
),
numbered AS (SELECT *, hour - to_hours(CAST(row_number() OVER (PARTITION BY icao ORDER BY hour) AS INTEGER)) AS stretch FROM low),
spells AS (SELECT *, strftime(min(hour) OVER (PARTITION BY icao, stretch), '%Y-%m-%d %H ') || icao AS spell FROM numbered),
positions AS (
    SELECT icao, radians(avg(lat)) AS lat, radians(avg(lon)) AS lon FROM dest
    WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY icao
),
close AS (
    SELECT a.icao, b.icao AS other FROM positions a JOIN positions b ON a.icao <> b.icao
    WHERE 2 * 6371.0088 * asin(least(1.0, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 300
),
links AS (
    SELECT DISTINCT a.spell, b.spell AS linked
    FROM spells a JOIN close c ON c.icao = a.icao JOIN spells b ON b.icao = c.other AND b.hour = a.hour
),
reached AS (
    SELECT DISTINCT spell AS origin, spell FROM spells
    UNION
    SELECT r.origin, l.linked FROM reached r JOIN links l ON l.spell = r.spell
),
events AS (SELECT spell, min(origin) AS event FROM reached GROUP BY spell)
SELECT min(hour) AS start_hour, arg_min(icao, (hour, icao)) AS first_icao, max(hour) AS end_hour,
    count(DISTINCT icao) AS n_airports, count(DISTINCT hour) AS n_hours, count(*) AS n_airport_hours,
    count(*) FILTER (category = 'LIFR') AS n_lifr
FROM spells JOIN events USING (spell) GROUP BY event
