-- Days with mean PM10 above 50 per country.
WITH d AS (
  SELECT country, (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)) AS day, count(*) AS n, sum(PM10) AS s, avg(PM10) AS mean
  FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL AND PM10 IS NOT NULL GROUP BY 1, 2
)
SELECT country, count(*) AS days, count(*) FILTER (WHERE mean > 50.0) AS exceed_days,
       min(CASE WHEN mean > 50.0 THEN day END) AS first_exceed_day
FROM d GROUP BY country
