WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{hourly}}
SELECT date, icao, time_utc,
    100 * exp(17.625 * dewpoint_c / (243.04 + dewpoint_c)) / exp(17.625 * temperature_c / (243.04 + temperature_c)) AS rh_percent,
    dewpoint_c > temperature_c AS supersaturated
FROM hourly WHERE temperature_c IS NOT NULL AND dewpoint_c IS NOT NULL
