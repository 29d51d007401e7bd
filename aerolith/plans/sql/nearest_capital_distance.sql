-- Nearest capital and haversine distance of every sampled location.
WITH caps AS (
  SELECT capital,
         CASE WHEN regexp_matches(regexp_replace(capital_lat, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capital_lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cap_lat,
         CASE WHEN regexp_matches(regexp_replace(capital_lng, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capital_lng, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cap_lng
  FROM capital_cities
), rc AS (SELECT * FROM caps WHERE cap_lat IS NOT NULL AND cap_lng IS NOT NULL), loc AS (
  SELECT DISTINCT Lat, Lon FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND Lat IS NOT NULL AND Lon IS NOT NULL
), d AS (
  SELECT Lat, Lon, capital,
         2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(cap_lat - Lat) / 2), 2)
             + cos(radians(Lat)) * cos(radians(cap_lat)) * pow(sin(radians(cap_lng - Lon) / 2), 2)))) AS distance_km
  FROM loc, rc
)
SELECT Lat, Lon, arg_min_null(capital, (distance_km, capital IS NULL, capital)) AS capital, min(distance_km) AS distance_km
FROM d GROUP BY Lat, Lon
