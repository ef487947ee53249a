WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}},
hi AS (
    SELECT icao, CAST(month(date) AS INTEGER) AS month, max_temperature AS record_high, date AS record_high_date,
        row_number() OVER (PARTITION BY icao, month(date) ORDER BY max_temperature DESC, date) AS rk
    FROM merged WHERE max_temperature IS NOT NULL
),
lo AS (
    SELECT icao, CAST(month(date) AS INTEGER) AS month, min_temperature AS record_low, date AS record_low_date,
        row_number() OVER (PARTITION BY icao, month(date) ORDER BY min_temperature, date) AS rk
    FROM merged WHERE min_temperature IS NOT NULL
),
keys AS (SELECT icao, month FROM hi WHERE rk = 1 UNION SELECT icao, month FROM lo WHERE rk = 1)
SELECT k.icao, k.month, h.record_high, h.record_high_date, l.record_low, l.record_low_date
FROM keys k LEFT JOIN hi h ON h.icao = k.icao AND h.month = k.month AND h.rk = 1
LEFT JOIN lo l ON l.icao = k.icao AND l.month = k.month AND l.rk = 1
