WITH {{parsed}}, {{dest}}, {{rows}}, {{merged}}, {{degree}}
SELECT icao, CAST(date_trunc('month', date) AS DATE) AS month, sum(hdd) AS hdd_total, sum(cdd) AS cdd_total,
    count(*) AS n_days, count(*) = day(last_day(date_trunc('month', date))) AS complete
FROM degree GROUP BY icao, date_trunc('month', date)
