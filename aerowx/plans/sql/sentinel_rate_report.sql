WITH {{parsed}}, {{good}},
per AS (
    SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year, count(*) AS n_reports,
        sum(CASE WHEN CAST(temperature AS BIGINT) = 9999 THEN 1 ELSE 0 END) AS temperature,
        sum(CASE WHEN CAST(temperature_dewpoint AS BIGINT) = 9999 THEN 1 ELSE 0 END) AS temperature_dewpoint,
        sum(CASE WHEN CAST(wind_speed AS BIGINT) = 9999 THEN 1 ELSE 0 END) AS wind_speed,
        sum(CASE WHEN CAST(ceiling_height AS BIGINT) = 99999 THEN 1 ELSE 0 END) AS ceiling_height,
        sum(CASE WHEN CAST(visibility_distance AS BIGINT) = 999999 THEN 1 ELSE 0 END) AS visibility_distance,
        sum(CASE WHEN CAST(air_pressure AS BIGINT) = 99999 THEN 1 ELSE 0 END) AS air_pressure,
        sum(CASE WHEN AA1_depth IS NULL OR CAST(AA1_depth AS BIGINT) = 9999 THEN 1 ELSE 0 END) AS precip_mm,
        sum(CASE WHEN GA1_coverage_code IS NULL OR CAST(GA1_coverage_code AS BIGINT) = 99 THEN 1 ELSE 0 END) AS sky_cover_percent
    FROM good GROUP BY file_usaf, file_wban, file_year
)
SELECT usaf, wban, year, measure, n_reports, n_missing, n_missing / n_reports AS missing_share
FROM per UNPIVOT (n_missing FOR measure IN (temperature, temperature_dewpoint, wind_speed, ceiling_height,
    visibility_distance, air_pressure, precip_mm, sky_cover_percent))
