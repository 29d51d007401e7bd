-- Capital pairs whose +-0.1 degree boxes overlap or touch.
WITH caps AS (
  SELECT capital,
         CASE WHEN regexp_matches(regexp_replace(capital_lat, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capital_lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(regexp_replace(capital_lng, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capital_lng, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng
  FROM capital_cities
), rc AS (SELECT * FROM caps WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT a.capital AS capital_a, b.capital AS capital_b, abs(a.lat - b.lat) AS lat_gap, abs(a.lng - b.lng) AS lng_gap
FROM rc a JOIN rc b ON a.capital < b.capital
WHERE abs(a.lat - b.lat) <= 0.2 AND abs(a.lng - b.lng) <= 0.2
