-- Readings and mean PM10 per normalised weather description.
WITH d AS (
  SELECT lower(regexp_replace(regexp_replace(weather_description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS description, PM10
  FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
)
SELECT CASE WHEN description <> '' THEN description END AS description, count(*) AS readings, avg(PM10) AS avg_PM10
FROM d GROUP BY 1
