WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{local_base}}, {{hourly_local}},
a AS (SELECT *, timezone(timezone, utc_date_time AT TIME ZONE 'UTC') AS iana_local FROM hourly_local WHERE timezone IS NOT NULL)
SELECT icao, utc_date_time, timezone, local_date_time, iana_local,
    CAST(epoch(local_date_time - iana_local) / 60 AS INTEGER) AS diff_min
FROM a WHERE local_date_time IS NULL OR local_date_time <> iana_local
