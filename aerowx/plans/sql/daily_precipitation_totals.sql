WITH {{parsed}}, {{dest}}, hours AS (
    SELECT d.usaf, d.wban, d.icao, d.timezone, c.obs_date, CAST(substr(c.time, 1, 2) AS INTEGER) AS h,
           max(CAST(c.AA1_depth AS BIGINT)) AS depth
    FROM checked c JOIN dest d ON c.file_usaf = d.usaf AND c.file_wban = d.wban
    WHERE c.clean_ok AND c.file_year IN (2023, 2024) AND d.timezone IS NOT NULL
      AND substr(c.add_section, instr(c.add_section, 'AA1') + 3, 2) = '01' AND instr(c.add_section, 'AA1') > 0
      AND regexp_full_match(c.AA1_depth, '[+-]?[0-9]+') AND CAST(c.AA1_depth AS BIGINT) <> 9999
    GROUP BY ALL
)
SELECT usaf, wban, icao,
    CAST(timezone(timezone, (CAST(obs_date AS TIMESTAMP) + to_hours(h)) AT TIME ZONE 'UTC') AS DATE) AS date,
    sum(depth) / 10 AS total_mm, max(depth) / 10 AS max_hour_mm, count(*) AS n_hours, count(*) FILTER (depth > 0) AS wet_hours
FROM hours GROUP BY ALL
