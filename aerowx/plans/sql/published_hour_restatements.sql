WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}},
early_rows AS (
    SELECT r.* FROM station_rows r
    WHERE EXISTS (SELECT 1 FROM archive_lines a WHERE a.source_file = r.source_file AND a.line_no = r.line_no
                  AND a.loaded_at < TIMESTAMP '2025-01-01')
),
early_station AS (SELECT icao, year, max(usaf || '-' || wban) AS station FROM early_rows GROUP BY icao, year),
early_clean AS (
    SELECT DISTINCT r.* EXCLUDE (source_file, line_no, usaf, wban)
    FROM early_rows r JOIN early_station k ON r.icao = k.icao AND r.year = k.year AND r.usaf || '-' || r.wban = k.station
),
published AS (
    SELECT date, icao, substr(time, 1, 2) || ':00' AS time_utc,
        round_even(sum(round(temperature * 10)) * 10 / count(temperature), 0) / 100 + 0.0 AS temperature_c,
        round_even(sum(round(temperature_dewpoint * 10)) * 10 / count(temperature_dewpoint), 0) / 100 + 0.0 AS dewpoint_c,
        round_even(sum(round(wind_speed * 10)) * 10 / count(wind_speed), 0) / 100 + 0.0 AS wind_speed_ms,
        round_even(sum(round(ceiling_height * 10)) * 10 / count(ceiling_height), 0) / 100 + 0.0 AS ceiling_height_m,
        round_even(sum(round(visibility_distance * 10)) * 10 / count(visibility_distance), 0) / 100 + 0.0 AS visibility_m,
        round_even(sum(round(air_pressure * 10)) * 10 / count(air_pressure), 0) / 100 + 0.0 AS air_pressure_,
        round_even(sum(round(precip_mm * 10)) * 10 / count(precip_mm), 0) / 100 + 0.0 AS precip_mm,
        round_even(sum(round(sky_cover_percent * 10)) * 10 / count(sky_cover_percent), 0) / 100 + 0.0 AS sky_cover_percent
    FROM early_clean GROUP BY ALL
),
compared AS (
    SELECT coalesce(p.date, c.date) AS date, coalesce(p.icao, c.icao) AS icao, coalesce(p.time_utc, c.time_utc) AS time_utc,
        CASE WHEN p.date IS NULL THEN 'added' WHEN c.date IS NULL THEN 'removed' ELSE 'changed' END AS change,
        (p.temperature_c IS DISTINCT FROM c.temperature_c)::INTEGER + (p.dewpoint_c IS DISTINCT FROM c.dewpoint_c)::INTEGER
        + (p.wind_speed_ms IS DISTINCT FROM c.wind_speed_ms)::INTEGER + (p.ceiling_height_m IS DISTINCT FROM c.ceiling_height_m)::INTEGER
        + (p.visibility_m IS DISTINCT FROM c.visibility_m)::INTEGER + (p.air_pressure_ IS DISTINCT FROM c.air_pressure_)::INTEGER
        + (p.precip_mm IS DISTINCT FROM c.precip_mm)::INTEGER + (p.sky_cover_percent IS DISTINCT FROM c.sky_cover_percent)::INTEGER AS n_measures,
        p.temperature_c AS published_c, c.temperature_c AS current_c
    FROM published p FULL JOIN lenient c ON p.date = c.date AND p.icao = c.icao AND p.time_utc = c.time_utc
)
SELECT * FROM compared WHERE change <> 'changed' OR n_measures > 0
