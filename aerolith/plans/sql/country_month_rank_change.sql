-- Monthly PM10 rank per country and its change since the previous month.
WITH m AS (
  SELECT date_trunc('month', (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)))::DATE AS month, country, avg(PM10) AS mean_pm10
  FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL AND PM10 IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY mean_pm10 DESC) AS INTEGER) AS rank FROM m
)
SELECT a.month, a.country, a.mean_pm10, a.rank, b.rank AS prev_rank, CAST(b.rank - a.rank AS INTEGER) AS change
FROM r a LEFT JOIN r b ON a.country = b.country AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
