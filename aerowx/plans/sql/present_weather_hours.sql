WITH {{parsed}}, {{dest}}, {{rows}},
kept AS (SELECT icao, year, max(usaf || '-' || wban) AS station FROM station_rows GROUP BY icao, year),
l AS (
    SELECT c.file_usaf, c.file_wban, u.icao, c.file_year AS year, c.obs_date AS date, CAST(substr(c.time, 1, 2) AS INTEGER) AS hour,
        string_split(coalesce(CASE WHEN instr(substr(c.record, 106), 'REM') > 0
            THEN regexp_extract(substr(c.record, 106), 'REM(.*?)(?:EQD|QNN|$)', 1) END, ''), ' ') AS tokens
    FROM checked c JOIN units u ON c.file_usaf = u.usaf AND c.file_wban = u.wban AND c.file_year = u.year
    WHERE c.clean_ok
),
k AS (SELECT l.* FROM l JOIN kept ON l.icao = kept.icao AND l.year = kept.year AND l.file_usaf || '-' || l.file_wban = kept.station),
f AS (
    SELECT icao, date, hour,
        max(CASE WHEN len(list_filter(tokens, lambda x: contains(x, 'TS'))) > 0 THEN 1 ELSE 0 END) AS t,
        max(CASE WHEN len(list_filter(tokens, lambda x: x IN ('FG', 'BCFG', 'FZFG'))) > 0 THEN 1 ELSE 0 END) AS fg,
        max(CASE WHEN len(list_filter(tokens, lambda x: starts_with(x, 'FZ') OR starts_with(x, '-FZ'))) > 0 THEN 1 ELSE 0 END) AS z
    FROM k GROUP BY ALL
)
SELECT icao, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_hours, sum(t) AS hours_thunder,
    sum(fg) AS hours_fog, sum(z) AS hours_freezing
FROM f GROUP BY ALL
