offs AS (SELECT DISTINCT tz_name, is_dst, utc_offset_h FROM zone_offsets),
hourly_local AS (
    SELECT h.utc_date_time + to_minutes(CAST(round(o.utc_offset_h * 60) AS INTEGER)) AS local_date_time, h.icao,
        h.temperature_c, h.dewpoint_c, h.wind_speed_ms, h.ceiling_height_m, h.visibility_m, h.air_pressure_,
        h.precip_mm, h.sky_cover_percent, h.fixed_dst AS is_dst, p.timezone, o.utc_offset_h, h.utc_date_time
    FROM hourly_ts h LEFT JOIN pairs p ON h.icao = p.icao
    LEFT JOIN offs o ON o.tz_name = p.timezone AND o.is_dst = h.fixed_dst
)
