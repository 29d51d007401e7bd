-- PM10, NO2 and O3 by local hour of measurement.
SELECT CAST(((pollution_dt + timezone) % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS local_hour,
       count(*) AS readings, avg(PM10) AS avg_PM10, avg(NO2) AS avg_NO2, avg(O3) AS avg_O3
FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL AND timezone IS NOT NULL
GROUP BY 1
