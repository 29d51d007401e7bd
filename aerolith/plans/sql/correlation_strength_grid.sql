-- The 37 zero-filled coefficients on an integer grid with bubble sizes.
WITH kept AS (SELECT * FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')),
c AS (
SELECT 'temperature' AS weatherFactor, 'PM10' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'CO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'NO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'NO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'SO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'PM2_5' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'PM10' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'CO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'NO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'NO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'SO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'PM2_5' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(pressure AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(pressure AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'PM10' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'CO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'NO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'NO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'SO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'PM2_5' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(humidity AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(humidity AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'PM10' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'CO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'NO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'NO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'SO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'PM2_5' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(visibility AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(visibility AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'PM10' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'CO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'NO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'NO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'SO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'PM2_5' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(wind_speed AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(wind_speed AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'PM10' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM10, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM10, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'CO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(CO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(CO, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'NO' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'NO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(NO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(NO2, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'SO2' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(SO2, 0.0)) = 0 THEN NULL ELSE corr(coalesce(SO2, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'PM2_5' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(cloudiness AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(PM2_5, 0.0)) = 0 THEN NULL ELSE corr(coalesce(PM2_5, 0.0), coalesce(CAST(cloudiness AS DOUBLE), 0.0)) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'O3' AS pollutionFactor, CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(temperature AS DOUBLE), 0.0)) = 0 OR var_pop(coalesce(O3, 0.0)) = 0 THEN NULL ELSE corr(coalesce(O3, 0.0), coalesce(CAST(temperature AS DOUBLE), 0.0)) END AS pearson FROM kept
)
SELECT weatherFactor, pollutionFactor, pearson,
  CAST(dense_rank() OVER (ORDER BY weatherFactor) - 1 AS INTEGER) AS x,
  CAST(dense_rank() OVER (ORDER BY pollutionFactor) - 1 AS INTEGER) AS y,
  abs(pearson) * 1000 AS size
FROM c
