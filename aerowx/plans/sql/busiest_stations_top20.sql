WITH lines AS (
    SELECT DISTINCT source_file, line_no,
        regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 1) AS usaf,
        regexp_extract(source_file, '([0-9]{6})-([0-9]{5})-([0-9]{4})\.gz$', 2) AS wban
    FROM archive_lines
),
per AS (SELECT usaf, wban, count(*) AS n_lines FROM lines GROUP BY ALL),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, usaf, wban) AS INTEGER) AS rank, usaf, wban, n_lines,
           n_lines / sum(n_lines) OVER () AS share
    FROM per
)
SELECT * FROM ranked WHERE rank <= 20
