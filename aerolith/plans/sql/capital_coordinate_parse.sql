-- Capital coordinates read from trimmed decimal text, with a validity flag.
WITH c AS (
  SELECT capital, country_code,
         CASE WHEN regexp_matches(regexp_replace(capital_lat, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capital_lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(regexp_replace(capital_lng, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capital_lng, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng
  FROM capital_cities
)
SELECT capital, country_code, lat, lng,
       coalesce(lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS valid
FROM c
