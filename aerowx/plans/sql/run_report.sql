WITH {{parsed}}, {{dest}},
units AS (SELECT d.usaf, d.wban, d.icao, y.year FROM dest d CROSS JOIN (VALUES (2023), (2024)) AS y(year)),
lines AS (SELECT DISTINCT source_file, line_no, file_usaf, file_wban, file_year, clean_ok FROM checked WHERE file_year IS NOT NULL),
counts AS (
    SELECT file_usaf AS usaf, file_wban AS wban, file_year AS year,
        sum(CASE WHEN clean_ok THEN 1 ELSE 0 END) AS n_rows, sum(CASE WHEN clean_ok THEN 0 ELSE 1 END) AS n_rejected
    FROM lines GROUP BY ALL
),
files AS (
    SELECT regexp_extract(path, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 1) AS usaf,
           regexp_extract(path, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 2) AS wban,
           CAST(regexp_extract(path, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 3) AS INTEGER) AS year,
           count(DISTINCT path) AS n_files
    FROM archive_files WHERE regexp_matches(path, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$') GROUP BY ALL
)
SELECT u.usaf, u.wban, u.icao, u.year,
    CASE WHEN coalesce(c.n_rows, 0) > 0 THEN 'ok'
         WHEN f.n_files IS NOT NULL OR c.usaf IS NOT NULL THEN 'no_data' ELSE 'missing' END AS status,
    coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_rejected, 0) AS n_rejected, coalesce(f.n_files, 0) AS n_files
FROM units u LEFT JOIN counts c USING (usaf, wban, year) LEFT JOIN files f USING (usaf, wban, year)
