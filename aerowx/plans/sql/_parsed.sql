parsed AS (
    SELECT
        source_file, line_no, record, loaded_at,
        length(record) AS len,
        regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 1) AS file_usaf,
        regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 2) AS file_wban,
        TRY_CAST(regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 3) AS INTEGER) AS file_year,
        substr(record, 5, 6) AS usaf_station,
        substr(record, 11, 5) AS wban_station,
        substr(record, 16, 8) AS date,
        substr(record, 24, 4) AS time,
        substr(record, 29, 6) AS latitude,
        substr(record, 35, 7) AS longitude,
        substr(record, 47, 5) AS elevation,
        substr(record, 61, 3) AS wind_direction,
        substr(record, 66, 4) AS wind_speed,
        substr(record, 71, 5) AS ceiling_height,
        substr(record, 79, 6) AS visibility_distance,
        substr(record, 88, 5) AS temperature,
        substr(record, 94, 5) AS temperature_dewpoint,
        substr(record, 100, 5) AS air_pressure,
        CASE WHEN substr(record, 106, 3) = 'ADD'
             THEN regexp_extract(record, '^.{105}ADD(.*?)(?:REM|EQD|QNN|$)', 1) END AS add_section
    FROM archive_lines
),
fields AS (
    SELECT *,
        CASE WHEN instr(add_section, 'AA1') > 0 THEN substr(add_section, instr(add_section, 'AA1') + 5, 4) END AS AA1_depth,
        CASE WHEN instr(add_section, 'GA1') > 0 THEN substr(add_section, instr(add_section, 'GA1') + 3, 2) END AS GA1_coverage_code,
        CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS obs_date,
        regexp_full_match(time, '([01][0-9]|2[0-3])[0-5][0-9]') AS time_ok
    FROM parsed
),
checked AS (
    SELECT *,
        CASE
            WHEN len < 105 THEN 'short'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN NOT time_ok THEN 'bad_time'
            WHEN NOT (regexp_full_match(wind_speed, '[+-]?[0-9]+')
                      AND regexp_full_match(ceiling_height, '[+-]?[0-9]+')
                      AND regexp_full_match(visibility_distance, '[+-]?[0-9]+')
                      AND regexp_full_match(temperature, '[+-]?[0-9]+')
                      AND regexp_full_match(temperature_dewpoint, '[+-]?[0-9]+')
                      AND regexp_full_match(air_pressure, '[+-]?[0-9]+')
                      AND (AA1_depth IS NULL OR regexp_full_match(AA1_depth, '[+-]?[0-9]+'))
                      AND (GA1_coverage_code IS NULL OR regexp_full_match(GA1_coverage_code, '[+-]?[0-9]+')))
                THEN 'bad_measure'
        END AS reason,
        (len >= 105 AND obs_date IS NOT NULL AND time_ok) AS clean_ok
    FROM fields
)
