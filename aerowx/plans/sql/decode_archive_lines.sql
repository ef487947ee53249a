WITH {{parsed}}
SELECT DISTINCT source_file, line_no, file_year, usaf_station, wban_station, date, time, latitude, longitude,
    elevation, wind_direction, wind_speed, ceiling_height, visibility_distance, temperature,
    temperature_dewpoint, air_pressure, AA1_depth, GA1_coverage_code
FROM checked WHERE len >= 105
