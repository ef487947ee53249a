good AS (
    SELECT DISTINCT source_file, line_no, file_usaf, file_wban, file_year, record, loaded_at, date, time, obs_date,
        wind_speed, ceiling_height, visibility_distance, temperature, temperature_dewpoint, air_pressure,
        AA1_depth, GA1_coverage_code, latitude, longitude, add_section,
        CAST(obs_date AS TIMESTAMP) + to_minutes(CAST(substr(time, 1, 2) AS INTEGER) * 60 + CAST(substr(time, 3, 2) AS INTEGER)) AS obs_time
    FROM checked WHERE reason IS NULL
)
