-- Readings, distinct locations and coordinate extremes per country code.
SELECT country, count(*) AS readings,
       count(DISTINCT CASE WHEN Lat IS NOT NULL AND Lon IS NOT NULL THEN (Lat, Lon) END) AS locations,
       min(Lat) AS min_lat, max(Lat) AS max_lat, min(Lon) AS min_lon, max(Lon) AS max_lon
FROM air_observations WHERE country IS NOT NULL GROUP BY country
