-- The 37 zero-filled weather/pollutant coefficients per country.
WITH kept AS (SELECT * FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN'))
SELECT country, 'temperature' AS weatherFactor, 'PM10' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'temperature' AS weatherFactor, 'CO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'temperature' AS weatherFactor, 'NO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'temperature' AS weatherFactor, 'NO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'temperature' AS weatherFactor, 'SO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'temperature' AS weatherFactor, 'PM2_5' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'pressure' AS weatherFactor, 'PM10' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'pressure' AS weatherFactor, 'CO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'pressure' AS weatherFactor, 'NO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'pressure' AS weatherFactor, 'NO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'pressure' AS weatherFactor, 'SO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'pressure' AS weatherFactor, 'PM2_5' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'humidity' AS weatherFactor, 'PM10' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'humidity' AS weatherFactor, 'CO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'humidity' AS weatherFactor, 'NO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'humidity' AS weatherFactor, 'NO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'humidity' AS weatherFactor, 'SO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'humidity' AS weatherFactor, 'PM2_5' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'visibility' AS weatherFactor, 'PM10' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'visibility' AS weatherFactor, 'CO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'visibility' AS weatherFactor, 'NO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'visibility' AS weatherFactor, 'NO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'visibility' AS weatherFactor, 'SO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'visibility' AS weatherFactor, 'PM2_5' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'wind_speed' AS weatherFactor, 'PM10' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'wind_speed' AS weatherFactor, 'CO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'wind_speed' AS weatherFactor, 'NO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'wind_speed' AS weatherFactor, 'NO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'wind_speed' AS weatherFactor, 'SO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'wind_speed' AS weatherFactor, 'PM2_5' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'cloudiness' AS weatherFactor, 'PM10' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'cloudiness' AS weatherFactor, 'CO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'cloudiness' AS weatherFactor, 'NO' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'cloudiness' AS weatherFactor, 'NO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'cloudiness' AS weatherFactor, 'SO2' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'cloudiness' AS weatherFactor, 'PM2_5' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
UNION ALL
SELECT country, 'temperature' AS weatherFactor, 'O3' AS pollutionFactor, count(*) AS rows, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(O3, 0.0)) = 0 THEN NULL ELSE corr(coalesce(O3, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept GROUP BY country
