lenient AS (
    SELECT date, icao, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS time_utc,
        round_even(sum(round(temperature * 10)) * 10 / count(temperature), 0) / 100 + 0.0 AS temperature_c,
        round_even(sum(round(temperature_dewpoint * 10)) * 10 / count(temperature_dewpoint), 0) / 100 + 0.0 AS dewpoint_c,
        round_even(sum(round(wind_speed * 10)) * 10 / count(wind_speed), 0) / 100 + 0.0 AS wind_speed_ms,
        round_even(sum(round(ceiling_height * 10)) * 10 / count(ceiling_height), 0) / 100 + 0.0 AS ceiling_height_m,
        round_even(sum(round(visibility_distance * 10)) * 10 / count(visibility_distance), 0) / 100 + 0.0 AS visibility_m,
        round_even(sum(round(air_pressure * 10)) * 10 / count(air_pressure), 0) / 100 + 0.0 AS air_pressure_,
        round_even(sum(round(precip_mm * 10)) * 10 / count(precip_mm), 0) / 100 + 0.0 AS precip_mm,
        round_even(sum(round(sky_cover_percent * 10)) * 10 / count(sky_cover_percent), 0) / 100 + 0.0 AS sky_cover_percent
    FROM (SELECT *, CAST(substr(time, 1, 2) AS INTEGER) AS h FROM clean)
    GROUP BY date, icao, h
)
