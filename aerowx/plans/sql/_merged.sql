merged AS (
    SELECT local_date AS date, icao, {{minmax}}
    FROM (
        SELECT r.*,
            CAST(timezone(d.timezone, (CAST(r.date AS TIMESTAMP)
                 + to_minutes(CAST(substr(r.time, 1, 2) AS INTEGER) * 60 + CAST(substr(r.time, 3, 2) AS INTEGER)))
                 AT TIME ZONE 'UTC') AS DATE) AS local_date
        FROM station_rows r JOIN dest d ON r.usaf = d.usaf AND r.wban = d.wban
        WHERE d.timezone IS NOT NULL
    )
    GROUP BY local_date, icao
)
