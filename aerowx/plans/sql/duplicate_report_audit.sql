WITH {{parsed}}, {{good}},
retried AS (
    SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year, sum(copies - 1) AS retried_rows
    FROM (SELECT file_usaf, file_wban, file_year, source_file, line_no, count(*) AS copies
          FROM parsed GROUP BY ALL)
    GROUP BY ALL
),
same AS (
    SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year, sum(n - 1) AS same_report
    FROM (SELECT file_usaf, file_wban, file_year, substr(record, 5) AS txt, count(*) AS n FROM good GROUP BY ALL)
    GROUP BY ALL
),
conflicts AS (
    SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year, sum(CASE WHEN v >= 2 THEN 1 ELSE 0 END) AS conflicting_times
    FROM (SELECT file_usaf, file_wban, file_year, date, time,
                 count(DISTINCT concat_ws('|', wind_speed, ceiling_height, visibility_distance, temperature,
                     temperature_dewpoint, air_pressure, coalesce(AA1_depth, chr(0)), coalesce(GA1_coverage_code, chr(0)))) AS v
          FROM good GROUP BY ALL)
    GROUP BY ALL
)
SELECT r.usaf, r.wban, r.year, r.retried_rows, coalesce(s.same_report, 0) AS same_report,
    coalesce(c.conflicting_times, 0) AS conflicting_times
FROM retried r LEFT JOIN same s USING (usaf, wban, year) LEFT JOIN conflicts c USING (usaf, wban, year)
