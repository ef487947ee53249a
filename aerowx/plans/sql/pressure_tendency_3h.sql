WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{lenient_start}},
p AS (SELECT icao, hour_start, air_pressure_ FROM lstart WHERE air_pressure_ IS NOT NULL)
SELECT a.icao, a.hour_start, a.air_pressure_ - b.air_pressure_ AS tendency_hpa, a.air_pressure_ - b.air_pressure_ <= -3 AS falling_fast
FROM p a JOIN p b ON a.icao = b.icao AND b.hour_start = a.hour_start - INTERVAL 3 HOUR
