-- Pearson coefficient of 37 pairs over rows where both values are present.
WITH kept AS (SELECT * FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN'))
SELECT 'temperature' AS weatherFactor, 'PM10' AS pollutionFactor, regr_count(PM10, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(PM10, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(PM10, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(PM10, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM10, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(PM10, CAST(temperature AS DOUBLE)) * regr_syy(PM10, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'CO' AS pollutionFactor, regr_count(CO, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(CO, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(CO, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(CO, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(CO, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(CO, CAST(temperature AS DOUBLE)) * regr_syy(CO, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'NO' AS pollutionFactor, regr_count(NO, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(NO, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(NO, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(NO, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(NO, CAST(temperature AS DOUBLE)) * regr_syy(NO, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'NO2' AS pollutionFactor, regr_count(NO2, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(NO2, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(NO2, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(NO2, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO2, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(NO2, CAST(temperature AS DOUBLE)) * regr_syy(NO2, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'SO2' AS pollutionFactor, regr_count(SO2, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(SO2, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(SO2, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(SO2, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(SO2, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(SO2, CAST(temperature AS DOUBLE)) * regr_syy(SO2, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'PM2_5' AS pollutionFactor, regr_count(PM2_5, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(PM2_5, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(PM2_5, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(PM2_5, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM2_5, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(PM2_5, CAST(temperature AS DOUBLE)) * regr_syy(PM2_5, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'PM10' AS pollutionFactor, regr_count(PM10, CAST(pressure AS DOUBLE)) AS n, CASE WHEN regr_count(PM10, CAST(pressure AS DOUBLE)) < 2 OR regr_sxx(PM10, CAST(pressure AS DOUBLE)) = 0 OR regr_syy(PM10, CAST(pressure AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM10, CAST(pressure AS DOUBLE)) / sqrt(regr_sxx(PM10, CAST(pressure AS DOUBLE)) * regr_syy(PM10, CAST(pressure AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'CO' AS pollutionFactor, regr_count(CO, CAST(pressure AS DOUBLE)) AS n, CASE WHEN regr_count(CO, CAST(pressure AS DOUBLE)) < 2 OR regr_sxx(CO, CAST(pressure AS DOUBLE)) = 0 OR regr_syy(CO, CAST(pressure AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(CO, CAST(pressure AS DOUBLE)) / sqrt(regr_sxx(CO, CAST(pressure AS DOUBLE)) * regr_syy(CO, CAST(pressure AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'NO' AS pollutionFactor, regr_count(NO, CAST(pressure AS DOUBLE)) AS n, CASE WHEN regr_count(NO, CAST(pressure AS DOUBLE)) < 2 OR regr_sxx(NO, CAST(pressure AS DOUBLE)) = 0 OR regr_syy(NO, CAST(pressure AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO, CAST(pressure AS DOUBLE)) / sqrt(regr_sxx(NO, CAST(pressure AS DOUBLE)) * regr_syy(NO, CAST(pressure AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'NO2' AS pollutionFactor, regr_count(NO2, CAST(pressure AS DOUBLE)) AS n, CASE WHEN regr_count(NO2, CAST(pressure AS DOUBLE)) < 2 OR regr_sxx(NO2, CAST(pressure AS DOUBLE)) = 0 OR regr_syy(NO2, CAST(pressure AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO2, CAST(pressure AS DOUBLE)) / sqrt(regr_sxx(NO2, CAST(pressure AS DOUBLE)) * regr_syy(NO2, CAST(pressure AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'SO2' AS pollutionFactor, regr_count(SO2, CAST(pressure AS DOUBLE)) AS n, CASE WHEN regr_count(SO2, CAST(pressure AS DOUBLE)) < 2 OR regr_sxx(SO2, CAST(pressure AS DOUBLE)) = 0 OR regr_syy(SO2, CAST(pressure AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(SO2, CAST(pressure AS DOUBLE)) / sqrt(regr_sxx(SO2, CAST(pressure AS DOUBLE)) * regr_syy(SO2, CAST(pressure AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'pressure' AS weatherFactor, 'PM2_5' AS pollutionFactor, regr_count(PM2_5, CAST(pressure AS DOUBLE)) AS n, CASE WHEN regr_count(PM2_5, CAST(pressure AS DOUBLE)) < 2 OR regr_sxx(PM2_5, CAST(pressure AS DOUBLE)) = 0 OR regr_syy(PM2_5, CAST(pressure AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM2_5, CAST(pressure AS DOUBLE)) / sqrt(regr_sxx(PM2_5, CAST(pressure AS DOUBLE)) * regr_syy(PM2_5, CAST(pressure AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'PM10' AS pollutionFactor, regr_count(PM10, CAST(humidity AS DOUBLE)) AS n, CASE WHEN regr_count(PM10, CAST(humidity AS DOUBLE)) < 2 OR regr_sxx(PM10, CAST(humidity AS DOUBLE)) = 0 OR regr_syy(PM10, CAST(humidity AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM10, CAST(humidity AS DOUBLE)) / sqrt(regr_sxx(PM10, CAST(humidity AS DOUBLE)) * regr_syy(PM10, CAST(humidity AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'CO' AS pollutionFactor, regr_count(CO, CAST(humidity AS DOUBLE)) AS n, CASE WHEN regr_count(CO, CAST(humidity AS DOUBLE)) < 2 OR regr_sxx(CO, CAST(humidity AS DOUBLE)) = 0 OR regr_syy(CO, CAST(humidity AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(CO, CAST(humidity AS DOUBLE)) / sqrt(regr_sxx(CO, CAST(humidity AS DOUBLE)) * regr_syy(CO, CAST(humidity AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'NO' AS pollutionFactor, regr_count(NO, CAST(humidity AS DOUBLE)) AS n, CASE WHEN regr_count(NO, CAST(humidity AS DOUBLE)) < 2 OR regr_sxx(NO, CAST(humidity AS DOUBLE)) = 0 OR regr_syy(NO, CAST(humidity AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO, CAST(humidity AS DOUBLE)) / sqrt(regr_sxx(NO, CAST(humidity AS DOUBLE)) * regr_syy(NO, CAST(humidity AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'NO2' AS pollutionFactor, regr_count(NO2, CAST(humidity AS DOUBLE)) AS n, CASE WHEN regr_count(NO2, CAST(humidity AS DOUBLE)) < 2 OR regr_sxx(NO2, CAST(humidity AS DOUBLE)) = 0 OR regr_syy(NO2, CAST(humidity AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO2, CAST(humidity AS DOUBLE)) / sqrt(regr_sxx(NO2, CAST(humidity AS DOUBLE)) * regr_syy(NO2, CAST(humidity AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'SO2' AS pollutionFactor, regr_count(SO2, CAST(humidity AS DOUBLE)) AS n, CASE WHEN regr_count(SO2, CAST(humidity AS DOUBLE)) < 2 OR regr_sxx(SO2, CAST(humidity AS DOUBLE)) = 0 OR regr_syy(SO2, CAST(humidity AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(SO2, CAST(humidity AS DOUBLE)) / sqrt(regr_sxx(SO2, CAST(humidity AS DOUBLE)) * regr_syy(SO2, CAST(humidity AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'humidity' AS weatherFactor, 'PM2_5' AS pollutionFactor, regr_count(PM2_5, CAST(humidity AS DOUBLE)) AS n, CASE WHEN regr_count(PM2_5, CAST(humidity AS DOUBLE)) < 2 OR regr_sxx(PM2_5, CAST(humidity AS DOUBLE)) = 0 OR regr_syy(PM2_5, CAST(humidity AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM2_5, CAST(humidity AS DOUBLE)) / sqrt(regr_sxx(PM2_5, CAST(humidity AS DOUBLE)) * regr_syy(PM2_5, CAST(humidity AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'PM10' AS pollutionFactor, regr_count(PM10, CAST(visibility AS DOUBLE)) AS n, CASE WHEN regr_count(PM10, CAST(visibility AS DOUBLE)) < 2 OR regr_sxx(PM10, CAST(visibility AS DOUBLE)) = 0 OR regr_syy(PM10, CAST(visibility AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM10, CAST(visibility AS DOUBLE)) / sqrt(regr_sxx(PM10, CAST(visibility AS DOUBLE)) * regr_syy(PM10, CAST(visibility AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'CO' AS pollutionFactor, regr_count(CO, CAST(visibility AS DOUBLE)) AS n, CASE WHEN regr_count(CO, CAST(visibility AS DOUBLE)) < 2 OR regr_sxx(CO, CAST(visibility AS DOUBLE)) = 0 OR regr_syy(CO, CAST(visibility AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(CO, CAST(visibility AS DOUBLE)) / sqrt(regr_sxx(CO, CAST(visibility AS DOUBLE)) * regr_syy(CO, CAST(visibility AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'NO' AS pollutionFactor, regr_count(NO, CAST(visibility AS DOUBLE)) AS n, CASE WHEN regr_count(NO, CAST(visibility AS DOUBLE)) < 2 OR regr_sxx(NO, CAST(visibility AS DOUBLE)) = 0 OR regr_syy(NO, CAST(visibility AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO, CAST(visibility AS DOUBLE)) / sqrt(regr_sxx(NO, CAST(visibility AS DOUBLE)) * regr_syy(NO, CAST(visibility AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'NO2' AS pollutionFactor, regr_count(NO2, CAST(visibility AS DOUBLE)) AS n, CASE WHEN regr_count(NO2, CAST(visibility AS DOUBLE)) < 2 OR regr_sxx(NO2, CAST(visibility AS DOUBLE)) = 0 OR regr_syy(NO2, CAST(visibility AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO2, CAST(visibility AS DOUBLE)) / sqrt(regr_sxx(NO2, CAST(visibility AS DOUBLE)) * regr_syy(NO2, CAST(visibility AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'SO2' AS pollutionFactor, regr_count(SO2, CAST(visibility AS DOUBLE)) AS n, CASE WHEN regr_count(SO2, CAST(visibility AS DOUBLE)) < 2 OR regr_sxx(SO2, CAST(visibility AS DOUBLE)) = 0 OR regr_syy(SO2, CAST(visibility AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(SO2, CAST(visibility AS DOUBLE)) / sqrt(regr_sxx(SO2, CAST(visibility AS DOUBLE)) * regr_syy(SO2, CAST(visibility AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'visibility' AS weatherFactor, 'PM2_5' AS pollutionFactor, regr_count(PM2_5, CAST(visibility AS DOUBLE)) AS n, CASE WHEN regr_count(PM2_5, CAST(visibility AS DOUBLE)) < 2 OR regr_sxx(PM2_5, CAST(visibility AS DOUBLE)) = 0 OR regr_syy(PM2_5, CAST(visibility AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM2_5, CAST(visibility AS DOUBLE)) / sqrt(regr_sxx(PM2_5, CAST(visibility AS DOUBLE)) * regr_syy(PM2_5, CAST(visibility AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'PM10' AS pollutionFactor, regr_count(PM10, CAST(wind_speed AS DOUBLE)) AS n, CASE WHEN regr_count(PM10, CAST(wind_speed AS DOUBLE)) < 2 OR regr_sxx(PM10, CAST(wind_speed AS DOUBLE)) = 0 OR regr_syy(PM10, CAST(wind_speed AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM10, CAST(wind_speed AS DOUBLE)) / sqrt(regr_sxx(PM10, CAST(wind_speed AS DOUBLE)) * regr_syy(PM10, CAST(wind_speed AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'CO' AS pollutionFactor, regr_count(CO, CAST(wind_speed AS DOUBLE)) AS n, CASE WHEN regr_count(CO, CAST(wind_speed AS DOUBLE)) < 2 OR regr_sxx(CO, CAST(wind_speed AS DOUBLE)) = 0 OR regr_syy(CO, CAST(wind_speed AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(CO, CAST(wind_speed AS DOUBLE)) / sqrt(regr_sxx(CO, CAST(wind_speed AS DOUBLE)) * regr_syy(CO, CAST(wind_speed AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'NO' AS pollutionFactor, regr_count(NO, CAST(wind_speed AS DOUBLE)) AS n, CASE WHEN regr_count(NO, CAST(wind_speed AS DOUBLE)) < 2 OR regr_sxx(NO, CAST(wind_speed AS DOUBLE)) = 0 OR regr_syy(NO, CAST(wind_speed AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO, CAST(wind_speed AS DOUBLE)) / sqrt(regr_sxx(NO, CAST(wind_speed AS DOUBLE)) * regr_syy(NO, CAST(wind_speed AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'NO2' AS pollutionFactor, regr_count(NO2, CAST(wind_speed AS DOUBLE)) AS n, CASE WHEN regr_count(NO2, CAST(wind_speed AS DOUBLE)) < 2 OR regr_sxx(NO2, CAST(wind_speed AS DOUBLE)) = 0 OR regr_syy(NO2, CAST(wind_speed AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO2, CAST(wind_speed AS DOUBLE)) / sqrt(regr_sxx(NO2, CAST(wind_speed AS DOUBLE)) * regr_syy(NO2, CAST(wind_speed AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'SO2' AS pollutionFactor, regr_count(SO2, CAST(wind_speed AS DOUBLE)) AS n, CASE WHEN regr_count(SO2, CAST(wind_speed AS DOUBLE)) < 2 OR regr_sxx(SO2, CAST(wind_speed AS DOUBLE)) = 0 OR regr_syy(SO2, CAST(wind_speed AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(SO2, CAST(wind_speed AS DOUBLE)) / sqrt(regr_sxx(SO2, CAST(wind_speed AS DOUBLE)) * regr_syy(SO2, CAST(wind_speed AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'wind_speed' AS weatherFactor, 'PM2_5' AS pollutionFactor, regr_count(PM2_5, CAST(wind_speed AS DOUBLE)) AS n, CASE WHEN regr_count(PM2_5, CAST(wind_speed AS DOUBLE)) < 2 OR regr_sxx(PM2_5, CAST(wind_speed AS DOUBLE)) = 0 OR regr_syy(PM2_5, CAST(wind_speed AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM2_5, CAST(wind_speed AS DOUBLE)) / sqrt(regr_sxx(PM2_5, CAST(wind_speed AS DOUBLE)) * regr_syy(PM2_5, CAST(wind_speed AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'PM10' AS pollutionFactor, regr_count(PM10, CAST(cloudiness AS DOUBLE)) AS n, CASE WHEN regr_count(PM10, CAST(cloudiness AS DOUBLE)) < 2 OR regr_sxx(PM10, CAST(cloudiness AS DOUBLE)) = 0 OR regr_syy(PM10, CAST(cloudiness AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM10, CAST(cloudiness AS DOUBLE)) / sqrt(regr_sxx(PM10, CAST(cloudiness AS DOUBLE)) * regr_syy(PM10, CAST(cloudiness AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'CO' AS pollutionFactor, regr_count(CO, CAST(cloudiness AS DOUBLE)) AS n, CASE WHEN regr_count(CO, CAST(cloudiness AS DOUBLE)) < 2 OR regr_sxx(CO, CAST(cloudiness AS DOUBLE)) = 0 OR regr_syy(CO, CAST(cloudiness AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(CO, CAST(cloudiness AS DOUBLE)) / sqrt(regr_sxx(CO, CAST(cloudiness AS DOUBLE)) * regr_syy(CO, CAST(cloudiness AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'NO' AS pollutionFactor, regr_count(NO, CAST(cloudiness AS DOUBLE)) AS n, CASE WHEN regr_count(NO, CAST(cloudiness AS DOUBLE)) < 2 OR regr_sxx(NO, CAST(cloudiness AS DOUBLE)) = 0 OR regr_syy(NO, CAST(cloudiness AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO, CAST(cloudiness AS DOUBLE)) / sqrt(regr_sxx(NO, CAST(cloudiness AS DOUBLE)) * regr_syy(NO, CAST(cloudiness AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'NO2' AS pollutionFactor, regr_count(NO2, CAST(cloudiness AS DOUBLE)) AS n, CASE WHEN regr_count(NO2, CAST(cloudiness AS DOUBLE)) < 2 OR regr_sxx(NO2, CAST(cloudiness AS DOUBLE)) = 0 OR regr_syy(NO2, CAST(cloudiness AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(NO2, CAST(cloudiness AS DOUBLE)) / sqrt(regr_sxx(NO2, CAST(cloudiness AS DOUBLE)) * regr_syy(NO2, CAST(cloudiness AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'SO2' AS pollutionFactor, regr_count(SO2, CAST(cloudiness AS DOUBLE)) AS n, CASE WHEN regr_count(SO2, CAST(cloudiness AS DOUBLE)) < 2 OR regr_sxx(SO2, CAST(cloudiness AS DOUBLE)) = 0 OR regr_syy(SO2, CAST(cloudiness AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(SO2, CAST(cloudiness AS DOUBLE)) / sqrt(regr_sxx(SO2, CAST(cloudiness AS DOUBLE)) * regr_syy(SO2, CAST(cloudiness AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'cloudiness' AS weatherFactor, 'PM2_5' AS pollutionFactor, regr_count(PM2_5, CAST(cloudiness AS DOUBLE)) AS n, CASE WHEN regr_count(PM2_5, CAST(cloudiness AS DOUBLE)) < 2 OR regr_sxx(PM2_5, CAST(cloudiness AS DOUBLE)) = 0 OR regr_syy(PM2_5, CAST(cloudiness AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(PM2_5, CAST(cloudiness AS DOUBLE)) / sqrt(regr_sxx(PM2_5, CAST(cloudiness AS DOUBLE)) * regr_syy(PM2_5, CAST(cloudiness AS DOUBLE))) END AS pearson FROM kept
UNION ALL
SELECT 'temperature' AS weatherFactor, 'O3' AS pollutionFactor, regr_count(O3, CAST(temperature AS DOUBLE)) AS n, CASE WHEN regr_count(O3, CAST(temperature AS DOUBLE)) < 2 OR regr_sxx(O3, CAST(temperature AS DOUBLE)) = 0 OR regr_syy(O3, CAST(temperature AS DOUBLE)) = 0 THEN NULL ELSE regr_sxy(O3, CAST(temperature AS DOUBLE)) / sqrt(regr_sxx(O3, CAST(temperature AS DOUBLE)) * regr_syy(O3, CAST(temperature AS DOUBLE))) END AS pearson FROM kept
