WITH {{parsed}}, {{dest}}, {{rows}}
SELECT DISTINCT date, time, icao, year, temperature, temperature_dewpoint, wind_speed, ceiling_height,
    visibility_distance, air_pressure, precip_mm, sky_cover_percent
FROM station_rows
