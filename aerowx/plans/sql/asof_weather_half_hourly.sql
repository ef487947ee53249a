WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{obs}},
span AS (SELECT icao, min(obs_time) AS lo, max(obs_time) AS hi FROM obs GROUP BY icao),
probes AS (
    SELECT icao, unnest(generate_series(
        to_timestamp(ceil(epoch(lo) / 1800) * 1800)::TIMESTAMP, hi, INTERVAL 30 MINUTE)) AS probe
    FROM span
),
m AS (
    SELECT p.icao, p.probe, o.obs_time, o.temperature, o.visibility_distance,
        row_number() OVER (PARTITION BY p.icao, p.probe ORDER BY o.obs_time DESC, o.temperature DESC NULLS LAST,
            o.visibility_distance DESC NULLS LAST) AS rk
    FROM probes p JOIN obs o ON o.icao = p.icao AND o.obs_time <= p.probe AND o.obs_time >= p.probe - INTERVAL 120 MINUTE
)
SELECT p.icao, p.probe, m.obs_time AS report_time, m.temperature, m.visibility_distance
FROM probes p LEFT JOIN m ON m.icao = p.icao AND m.probe = p.probe AND m.rk = 1
