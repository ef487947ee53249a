hourly AS (
    SELECT date, icao, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS time_utc,
        CASE WHEN count(temperature) = count(*) THEN round_even(sum(round(temperature * 10)) * 10 / count(temperature), 0) / 100 + 0.0 END AS temperature_c,
        CASE WHEN count(temperature_dewpoint) = count(*) THEN round_even(sum(round(temperature_dewpoint * 10)) * 10 / count(temperature_dewpoint), 0) / 100 + 0.0 END AS dewpoint_c,
        CASE WHEN count(wind_speed) = count(*) THEN round_even(sum(round(wind_speed * 10)) * 10 / count(wind_speed), 0) / 100 + 0.0 END AS wind_speed_ms,
        CASE WHEN count(ceiling_height) = count(*) THEN round_even(sum(round(ceiling_height * 10)) * 10 / count(ceiling_height), 0) / 100 + 0.0 END AS ceiling_height_m,
        CASE WHEN count(visibility_distance) = count(*) THEN round_even(sum(round(visibility_distance * 10)) * 10 / count(visibility_distance), 0) / 100 + 0.0 END AS visibility_m,
        CASE WHEN count(air_pressure) = count(*) THEN round_even(sum(round(air_pressure * 10)) * 10 / count(air_pressure), 0) / 100 + 0.0 END AS air_pressure_,
        CASE WHEN count(precip_mm) = count(*) THEN round_even(sum(round(precip_mm * 10)) * 10 / count(precip_mm), 0) / 100 + 0.0 END AS precip_mm,
        CASE WHEN count(sky_cover_percent) = count(*) THEN round_even(sum(round(sky_cover_percent * 10)) * 10 / count(sky_cover_percent), 0) / 100 + 0.0 END AS sky_cover_percent
    FROM (SELECT *, CAST(substr(time, 1, 2) AS INTEGER) AS h FROM clean)
    GROUP BY date, icao, h
)
