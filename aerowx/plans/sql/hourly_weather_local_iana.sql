WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{local_base}}, {{std_offsets}},
conv AS (
    SELECT h.*, p.timezone,
        CASE WHEN p.timezone IS NOT NULL THEN timezone(p.timezone, h.utc_date_time AT TIME ZONE 'UTC') END AS local_date_time
    FROM hourly_ts h LEFT JOIN pairs p ON h.icao = p.icao
)
SELECT c.local_date_time, c.icao, c.temperature_c, c.dewpoint_c, c.wind_speed_ms, c.ceiling_height_m, c.visibility_m,
    c.air_pressure_, c.precip_mm, c.sky_cover_percent,
    CASE WHEN c.timezone IS NOT NULL THEN epoch(c.local_date_time - c.utc_date_time) / 60 > s.std_min END AS is_dst,
    c.timezone, epoch(c.local_date_time - c.utc_date_time) / 3600.0 AS utc_offset_h, c.utc_date_time
FROM conv c LEFT JOIN std_offsets s ON s.tz = c.timezone AND s.yr = year(c.utc_date_time)
