-- Seven-day trailing mean PM10 per country and day.
WITH d AS (
  SELECT country, (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)) AS day, count(*) AS n, sum(PM10) AS s, avg(PM10) AS mean
  FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL AND PM10 IS NOT NULL GROUP BY 1, 2
)
SELECT a.country, a.day, sum(b.n) AS readings_7d, sum(b.s) / sum(b.n) AS avg_PM10_7d
FROM d a JOIN d b ON a.country = b.country AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.country, a.day
