-- Matched readings and rounded exact mean NO2 per capital and UTC day.
WITH kept AS (
  SELECT Lat, Lon, NO2, pollution_dt FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL
), caps AS (
  SELECT capital,
         CASE WHEN regexp_matches(trim(capital_lat, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(capital_lat, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(trim(capital_lng, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(capital_lng, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS lng
  FROM capital_cities
), m AS (
  SELECT c.capital, k.* FROM kept k JOIN caps c
    ON k.Lat BETWEEN c.lat - 0.1 AND c.lat + 0.1 AND k.Lon BETWEEN c.lng - 0.1 AND c.lng + 0.1
)
SELECT capital, (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)) AS day, count(*) AS readings, CASE WHEN count(NO2) = 0 THEN NULL ELSE sign(sum(CAST(round(NO2 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(NO2 * 1000000) AS HUGEINT))) * 10 + count(NO2) * 1000000) // (2 * count(NO2) * 1000000)) / 10.0 + 0.0 END AS NO2
FROM m GROUP BY 1, 2
