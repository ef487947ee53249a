min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    min(temperature_dewpoint) AS min_dewpoint, max(temperature_dewpoint) AS max_dewpoint,
    min(wind_speed) AS min_wind_speed, max(wind_speed) AS max_wind_speed,
    min(ceiling_height) AS min_ceiling_height, max(ceiling_height) AS max_ceiling_height,
    min(visibility_distance) AS min_visibility_distance, max(visibility_distance) AS max_visibility_distance,
    min(air_pressure) AS min_air_pressure, max(air_pressure) AS max_air_pressure,
    min(precip_mm) AS min_precip_mm, max(precip_mm) AS max_precip_mm,
    min(sky_cover_percent) AS min_sky_cover_percent, max(sky_cover_percent) AS max_sky_cover_percent
