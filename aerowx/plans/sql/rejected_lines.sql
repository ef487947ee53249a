WITH {{parsed}}
SELECT DISTINCT source_file, line_no, reason, CAST(len AS INTEGER) AS length
FROM checked WHERE reason IS NOT NULL
