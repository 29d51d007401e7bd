-- Rounded exact mean PM10 per 0.1-degree cell.
WITH kept AS (
  SELECT CAST(round(CAST(CAST(Lat AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lat_int, CAST(round(CAST(CAST(Lon AS VARCHAR) AS DECIMAL(38, 10)), 1) AS DOUBLE) + 0.0 AS lon_int, CO, NO, NO2, O3, SO2, PM2_5, PM10, NH3
  FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
)
SELECT lat_int, lon_int, CASE WHEN count(PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * 10 + count(PM10) * 1000000) // (2 * count(PM10) * 1000000)) / 10.0 + 0.0 END AS avg_PM10
FROM kept GROUP BY lat_int, lon_int
ORDER BY lat_int NULLS FIRST, lon_int NULLS FIRST
