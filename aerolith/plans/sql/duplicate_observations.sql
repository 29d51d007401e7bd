-- Rows, distinct rows and extra copies per country.
WITH g AS (SELECT country, count(*) AS n FROM air_observations GROUP BY "timestamp", "country", "location_name", "Lon", "Lat", "CO", "NO", "NO2", "O3", "SO2", "PM2_5", "PM10", "NH3", "pollution_dt", "weather_lon", "weather_lat", "weather_description", "temperature", "pressure", "humidity", "visibility", "wind_speed", "cloudiness", "sys_country", "sunrise", "sunset", "timezone")
SELECT country, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_copies FROM g GROUP BY country
