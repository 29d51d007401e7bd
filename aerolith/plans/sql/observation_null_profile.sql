-- Rows and NULL count of every observation column.
SELECT 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "country" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'location_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "location_name" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'Lon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "Lon" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'Lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "Lat" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'CO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "CO" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'NO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NO" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'NO2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NO2" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'O3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "O3" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'SO2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "SO2" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'PM2_5' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "PM2_5" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'PM10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "PM10" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'NH3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "NH3" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'pollution_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "pollution_dt" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'weather_lon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "weather_lon" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'weather_lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "weather_lat" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'weather_description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "weather_description" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'temperature' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "temperature" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'pressure' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "pressure" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'humidity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "humidity" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'visibility' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "visibility" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'wind_speed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "wind_speed" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'cloudiness' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "cloudiness" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'sys_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "sys_country" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'sunrise' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "sunrise" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'sunset' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "sunset" IS NULL) AS nulls FROM air_observations
UNION ALL
SELECT 'timezone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timezone" IS NULL) AS nulls FROM air_observations
