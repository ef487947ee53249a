WITH {{parsed}}, {{good}},
k AS (
    SELECT file_usaf AS usaf, file_wban AS wban, date, time, rtrim(substr(record, 42, 5)) AS report_type,
        source_file, line_no, loaded_at, record
    FROM good
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY usaf, wban, date, time, report_type ORDER BY loaded_at DESC, line_no DESC, source_file DESC) AS rk,
        count(DISTINCT substr(record, 5)) OVER (PARTITION BY usaf, wban, date, time, report_type) AS n_versions
    FROM k
)
SELECT usaf, wban, date, time, report_type, source_file, line_no, loaded_at, record, n_versions FROM r WHERE rk = 1
