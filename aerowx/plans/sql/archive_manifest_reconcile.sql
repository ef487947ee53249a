WITH listed AS (SELECT path, size_bytes FROM archive_files WHERE path LIKE '%.gz'),
per_line AS (
    SELECT source_file AS path, line_no, count(*) AS copies, min(length(record)) AS len
    FROM archive_lines GROUP BY source_file, line_no
),
per_path AS (
    SELECT path, count(*) AS n_lines, sum(CASE WHEN len < 105 THEN 1 ELSE 0 END) AS n_short,
           sum(copies - 1) AS n_repeated
    FROM per_line GROUP BY path
),
paths AS (SELECT path FROM listed UNION SELECT path FROM per_path)
SELECT p.path, l.path IS NOT NULL AS listed, l.size_bytes,
    coalesce(pp.n_lines, 0) AS n_lines, coalesce(pp.n_short, 0) AS n_short, coalesce(pp.n_repeated, 0) AS n_repeated,
    CASE WHEN l.path IS NULL THEN 'unlisted'
         WHEN coalesce(pp.n_lines, 0) = 0 THEN 'empty'
         WHEN coalesce(pp.n_short, 0) > 0 THEN 'truncated'
         ELSE 'ok' END AS state
FROM paths p LEFT JOIN listed l ON p.path = l.path LEFT JOIN per_path pp ON p.path = pp.path
