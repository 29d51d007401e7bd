-- Least-squares slope of daily mean PM10 per day, per country.
WITH d AS (
  SELECT country, (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)) AS day, count(*) AS n, sum(PM10) AS s, avg(PM10) AS mean
  FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL AND PM10 IS NOT NULL GROUP BY 1, 2
)
SELECT country, count(*) AS days,
       CASE WHEN count(*) >= 2 AND regr_sxx(mean, CAST(day - DATE '1970-01-01' AS DOUBLE)) <> 0
            THEN regr_slope(mean, CAST(day - DATE '1970-01-01' AS DOUBLE)) END AS slope_per_day
FROM d GROUP BY country
