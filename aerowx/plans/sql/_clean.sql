kept_station AS (
    SELECT icao, year, max(usaf || '-' || wban) AS station FROM station_rows GROUP BY icao, year
),
clean AS (
    SELECT DISTINCT r.date, r.time, r.icao, r.year, r.temperature, r.temperature_dewpoint, r.wind_speed,
        r.ceiling_height, r.visibility_distance, r.air_pressure, r.precip_mm, r.sky_cover_percent
    FROM station_rows r JOIN kept_station k
      ON r.icao = k.icao AND r.year = k.year AND r.usaf || '-' || r.wban = k.station
)
