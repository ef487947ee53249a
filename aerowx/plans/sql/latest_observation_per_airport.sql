WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{obs}},
r AS (
    SELECT *, row_number() OVER (PARTITION BY icao ORDER BY obs_time DESC, temperature DESC NULLS LAST,
        temperature_dewpoint DESC NULLS LAST, wind_speed DESC NULLS LAST, ceiling_height DESC NULLS LAST,
        visibility_distance DESC NULLS LAST, air_pressure DESC NULLS LAST, precip_mm DESC NULLS LAST,
        sky_cover_percent DESC NULLS LAST) AS rk
    FROM obs
)
SELECT icao, obs_time, temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance,
    air_pressure, precip_mm, sky_cover_percent
FROM r WHERE rk = 1
