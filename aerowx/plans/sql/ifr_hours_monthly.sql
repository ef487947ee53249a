WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{category}}
SELECT icao, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_hours,
    sum(CASE WHEN category IN ('IFR', 'LIFR') THEN 1 ELSE 0 END) AS n_ifr,
    sum(CASE WHEN category = 'LIFR' THEN 1 ELSE 0 END) AS n_lifr,
    sum(CASE WHEN category IN ('IFR', 'LIFR') THEN 1 ELSE 0 END) / count(*) AS ifr_share
FROM categorised GROUP BY ALL
