-- The twenty 0.1-degree cells with the highest mean PM10 among cells with 3 or more readings.
SELECT CAST(round(CAST(CAST(Lat AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lat_int, CAST(round(CAST(CAST(Lon AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lon_int, count(PM10) AS readings, avg(PM10) AS mean_pm10
FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND Lat IS NOT NULL AND Lon IS NOT NULL
GROUP BY 1, 2 HAVING count(PM10) >= 3
ORDER BY mean_pm10 DESC, lat_int, lon_int LIMIT 20
