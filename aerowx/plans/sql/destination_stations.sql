WITH {{dest}}
SELECT usaf, wban, station_name, icao, lat, lon, timezone FROM dest
