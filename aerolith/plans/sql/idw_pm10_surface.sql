-- Inverse-distance-weighted PM10 at the centres of half-degree cells with readings.
WITH r AS (SELECT Lat, Lon, PM10 FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND Lat IS NOT NULL AND Lon IS NOT NULL AND PM10 IS NOT NULL),
t AS (SELECT DISTINCT floor(2 * Lat) / 2 + 0.25 AS t_lat, floor(2 * Lon) / 2 + 0.25 AS t_lon FROM r),
u AS (
  SELECT t_lat, t_lon, PM10, sqrt(pow(Lat - t_lat, 2) + pow(Lon - t_lon, 2)) AS d
  FROM t JOIN r ON abs(Lat - t_lat) <= 1.0 AND abs(Lon - t_lon) <= 1.0
)
SELECT t_lat, t_lon, count(*) AS used,
       CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(PM10) FILTER (WHERE d = 0)
            ELSE sum(PM10 / (d * d)) / sum(1 / (d * d)) END AS pm10
FROM u GROUP BY t_lat, t_lon
