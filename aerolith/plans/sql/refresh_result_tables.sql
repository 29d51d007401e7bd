-- Rows each published result table holds after a refresh.
SELECT 'HighPollution' AS table_name, count(*) AS rows FROM (
WITH kept AS (
  SELECT country, PM10 FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
), joined AS (
  SELECT c.Country AS country, k.PM10 FROM kept k JOIN country_codes c ON c.Code = k.country
)
SELECT country, CASE WHEN count(PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * 10 + count(PM10) * 1000000) // (2 * count(PM10) * 1000000)) / 10.0 + 0.0 END AS PM10
FROM joined GROUP BY country
ORDER BY PM10 DESC NULLS LAST, country ASC NULLS LAST
LIMIT 10
) AS t_HighPollution
UNION ALL
SELECT 'Correlation' AS table_name, count(*) AS rows FROM (
WITH kept AS (SELECT * FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN'))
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
) AS t_Correlation
UNION ALL
SELECT 'CapitalPollution' AS table_name, count(*) AS rows FROM (
WITH kept AS (
  SELECT Lat, Lon, CO, NO, NO2, O3, SO2, PM2_5, PM10, NH3 FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
), caps AS (
  SELECT capital,
         CASE WHEN regexp_matches(trim(capital_lat, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(capital_lat, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(trim(capital_lng, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(capital_lng, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lng
  FROM capital_cities
), m AS (
  SELECT c.capital, k.* FROM kept k JOIN caps c
    ON k.Lat BETWEEN c.lat - 0.1 AND c.lat + 0.1 AND k.Lon BETWEEN c.lng - 0.1 AND c.lng + 0.1
)
SELECT capital, CASE WHEN count(NO2) = 0 THEN NULL ELSE sign(sum(CAST(round(NO2 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(NO2 * 1000000) AS HUGEINT))) * 10 + count(NO2) * 1000000) // (2 * count(NO2) * 1000000)) / 10.0 + 0.0 END AS NO2 FROM m GROUP BY capital
ORDER BY NO2 DESC NULLS LAST, capital ASC NULLS LAST
LIMIT 10
) AS t_CapitalPollution
UNION ALL
SELECT 'Distribution' AS table_name, count(*) AS rows FROM (
WITH kept AS (
  SELECT CAST(round(CAST(CAST(Lat AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lat_int, CAST(round(CAST(CAST(Lon AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lon_int, CO, NO, NO2, O3, SO2, PM2_5, PM10, NH3
  FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
)
SELECT lat_int, lon_int, CASE WHEN count(PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * 10 + count(PM10) * 1000000) // (2 * count(PM10) * 1000000)) / 10.0 + 0.0 END AS avg_PM10
FROM kept GROUP BY lat_int, lon_int
ORDER BY lat_int NULLS FIRST, lon_int NULLS FIRST
) AS t_Distribution
