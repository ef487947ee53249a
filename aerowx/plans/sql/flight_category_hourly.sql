WITH {{parsed}}, {{dest}}, {{rows}}, {{clean}}, {{lenient}}, {{category}}
SELECT date, icao, time_utc, category FROM categorised
