WITH {{parsed}}
SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year, report_type,
    CASE WHEN regexp_full_match(substr(time, 3, 2), '[0-9]{2}') THEN CAST(substr(time, 3, 2) AS INTEGER) END AS minute,
    count(*) AS n
FROM (SELECT DISTINCT source_file, line_no, file_usaf, file_wban, file_year, rtrim(substr(record, 42, 5)) AS report_type, time
      FROM checked WHERE len >= 105)
GROUP BY ALL
