units AS (
    SELECT d.usaf, d.wban, d.icao, y.year FROM dest d CROSS JOIN (VALUES (2023), (2024)) AS y(year)
),
station_rows AS (
    SELECT c.source_file, c.line_no, u.usaf, u.wban, u.icao, c.file_year AS year, c.obs_date AS date, c.time,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.temperature, '[+-]?[0-9]+') THEN CAST(c.temperature AS BIGINT) END, 9999) AS DOUBLE) / 10 AS temperature,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.temperature_dewpoint, '[+-]?[0-9]+') THEN CAST(c.temperature_dewpoint AS BIGINT) END, 9999) AS DOUBLE) / 10 AS temperature_dewpoint,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.wind_speed, '[+-]?[0-9]+') THEN CAST(c.wind_speed AS BIGINT) END, 9999) AS DOUBLE) / 10 AS wind_speed,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.ceiling_height, '[+-]?[0-9]+') THEN CAST(c.ceiling_height AS BIGINT) END, 99999) AS DOUBLE) / 10 AS ceiling_height,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.visibility_distance, '[+-]?[0-9]+') THEN CAST(c.visibility_distance AS BIGINT) END, 999999) AS DOUBLE) / 10 AS visibility_distance,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.air_pressure, '[+-]?[0-9]+') THEN CAST(c.air_pressure AS BIGINT) END, 99999) AS DOUBLE) / 10 AS air_pressure,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.AA1_depth, '[+-]?[0-9]+') THEN CAST(c.AA1_depth AS BIGINT) END, 9999) AS DOUBLE) / 10 AS precip_mm,
        CAST(NULLIF(CASE WHEN regexp_full_match(c.GA1_coverage_code, '[+-]?[0-9]+') THEN CAST(c.GA1_coverage_code AS BIGINT) END, 99) AS DOUBLE) AS sky_cover_percent
    FROM checked c JOIN units u ON c.file_usaf = u.usaf AND c.file_wban = u.wban AND c.file_year = u.year
    WHERE c.clean_ok
)
