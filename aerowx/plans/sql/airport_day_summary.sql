WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}, {{lenient}}, {{category}}, {{merged}}, {{single_zone}},
rh AS (
    SELECT date, icao, time_utc,
        100 * exp(17.625 * dewpoint_c / (243.04 + dewpoint_c)) / exp(17.625 * temperature_c / (243.04 + temperature_c)) AS rh_percent
    FROM hourly WHERE temperature_c IS NOT NULL AND dewpoint_c IS NOT NULL
),
hl AS (
    SELECT c.icao, CAST(timezone(z.timezone, (CAST(c.date AS TIMESTAMP) + to_hours(CAST(substr(c.time_utc, 1, 2) AS INTEGER))) AT TIME ZONE 'UTC') AS DATE) AS date,
        c.category, c.precip_mm, r.rh_percent
    FROM categorised c JOIN single_zone z ON c.icao = z.icao
    LEFT JOIN rh r ON r.date = c.date AND r.icao = c.icao AND r.time_utc = c.time_utc
),
per_day AS (
    SELECT icao, date, avg(rh_percent) AS mean_rh, sum(CASE WHEN category IN ('IFR', 'LIFR') THEN 1 ELSE 0 END) AS ifr_hours,
        sum(CASE WHEN precip_mm > 0 THEN 1 ELSE 0 END) AS wet_hours, count(*) AS n_hours
    FROM hl GROUP BY ALL
)
SELECT m.date, m.icao, m.min_temperature, m.max_temperature,
    CASE WHEN z.icao IS NOT NULL THEN p.mean_rh END AS mean_rh,
    CASE WHEN z.icao IS NOT NULL THEN coalesce(p.ifr_hours, 0) END AS ifr_hours,
    CASE WHEN z.icao IS NOT NULL THEN coalesce(p.wet_hours, 0) END AS wet_hours,
    CASE WHEN z.icao IS NOT NULL THEN coalesce(p.n_hours, 0) END AS n_hours
FROM merged m LEFT JOIN per_day p ON m.date = p.date AND m.icao = p.icao LEFT JOIN single_zone z ON m.icao = z.icao
