-- Observations with missing PM10 filled from the cell mean, else the country mean.
WITH o AS (SELECT *, CAST(round(CAST(CAST(Lat AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lat_int, CAST(round(CAST(CAST(Lon AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lon_int FROM air_observations),
cm AS (SELECT lat_int, lon_int, avg(PM10) AS m FROM o GROUP BY 1, 2),
km AS (SELECT country, avg(PM10) AS m FROM o GROUP BY 1)
SELECT o."timestamp", o."country", o."location_name", o."Lon", o."Lat", o."CO", o."NO", o."NO2", o."O3", o."SO2", o."PM2_5", coalesce(o.PM10, cm.m, km.m) AS PM10, o."NH3", o."pollution_dt", o."weather_lon", o."weather_lat", o."weather_description", o."temperature", o."pressure", o."humidity", o."visibility", o."wind_speed", o."cloudiness", o."sys_country", o."sunrise", o."sunset", o."timezone", o.PM10 IS NULL AND coalesce(cm.m, km.m) IS NOT NULL AS imputed
FROM o LEFT JOIN cm ON o.lat_int IS NOT DISTINCT FROM cm.lat_int AND o.lon_int IS NOT DISTINCT FROM cm.lon_int
       LEFT JOIN km ON o.country IS NOT DISTINCT FROM km.country
