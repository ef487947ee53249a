WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}},
days AS (
    SELECT icao, date, min_temperature AS a, max_temperature AS b, max_wind_speed AS c, min_ceiling_height AS d, min_visibility_distance AS e
    FROM merged WHERE a + b + c + d + e IS NOT NULL
),
scaled AS (
    SELECT icao, date,
        coalesce(a / nullif(stddev_pop(a) OVER w, 0), 0) AS a, coalesce(b / nullif(stddev_pop(b) OVER w, 0), 0) AS b,
        coalesce(c / nullif(stddev_pop(c) OVER w, 0), 0) AS c, coalesce(d / nullif(stddev_pop(d) OVER w, 0), 0) AS d,
        coalesce(e / nullif(stddev_pop(e) OVER w, 0), 0) AS e
    FROM days WINDOW w AS (PARTITION BY icao)
),
compared AS (
    SELECT x.icao, x.date, y.date AS similar_date,
        round(sqrt((x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.c - y.c) ** 2 + (x.d - y.d) ** 2 + (x.e - y.e) ** 2), 6) AS distance
    FROM scaled x JOIN scaled y ON x.icao = y.icao AND x.date <> y.date
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY icao, date ORDER BY distance, similar_date) AS rank FROM compared)
SELECT icao, date, rank, similar_date, distance FROM ranked WHERE rank <= 3
