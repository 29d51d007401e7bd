-- Readings whose weather and pollution coordinates differ, per country.
WITH g AS (
  SELECT country, CASE WHEN Lat IS NOT NULL AND Lon IS NOT NULL AND weather_lat IS NOT NULL AND weather_lon IS NOT NULL
                       THEN greatest(abs(weather_lat - Lat), abs(weather_lon - Lon)) END AS gap
  FROM air_observations
)
SELECT country, count(*) AS rows, count(gap) AS comparable, count(*) FILTER (WHERE gap > 0.0001) AS mismatched, max(gap) AS max_gap
FROM g GROUP BY country
