-- Matched readings and rounded exact mean of every pollutant per capital.
WITH kept AS (
  SELECT Lat, Lon, CO, NO, NO2, O3, SO2, PM2_5, PM10, NH3 FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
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
SELECT capital, count(*) AS matches,
  CASE WHEN count(CO) = 0 THEN NULL ELSE sign(sum(CAST(round(CO * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(CO * 1000000) AS HUGEINT))) * 10 + count(CO) * 1000000) // (2 * count(CO) * 1000000)) / 10.0 + 0.0 END AS CO,
  CASE WHEN count(NO) = 0 THEN NULL ELSE sign(sum(CAST(round(NO * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(NO * 1000000) AS HUGEINT))) * 10 + count(NO) * 1000000) // (2 * count(NO) * 1000000)) / 10.0 + 0.0 END AS NO,
  CASE WHEN count(NO2) = 0 THEN NULL ELSE sign(sum(CAST(round(NO2 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(NO2 * 1000000) AS HUGEINT))) * 10 + count(NO2) * 1000000) // (2 * count(NO2) * 1000000)) / 10.0 + 0.0 END AS NO2,
  CASE WHEN count(O3) = 0 THEN NULL ELSE sign(sum(CAST(round(O3 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(O3 * 1000000) AS HUGEINT))) * 10 + count(O3) * 1000000) // (2 * count(O3) * 1000000)) / 10.0 + 0.0 END AS O3,
  CASE WHEN count(SO2) = 0 THEN NULL ELSE sign(sum(CAST(round(SO2 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(SO2 * 1000000) AS HUGEINT))) * 10 + count(SO2) * 1000000) // (2 * count(SO2) * 1000000)) / 10.0 + 0.0 END AS SO2,
  CASE WHEN count(PM2_5) = 0 THEN NULL ELSE sign(sum(CAST(round(PM2_5 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM2_5 * 1000000) AS HUGEINT))) * 10 + count(PM2_5) * 1000000) // (2 * count(PM2_5) * 1000000)) / 10.0 + 0.0 END AS PM2_5,
  CASE WHEN count(PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * 10 + count(PM10) * 1000000) // (2 * count(PM10) * 1000000)) / 10.0 + 0.0 END AS PM10,
  CASE WHEN count(NH3) = 0 THEN NULL ELSE sign(sum(CAST(round(NH3 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(NH3 * 1000000) AS HUGEINT))) * 10 + count(NH3) * 1000000) // (2 * count(NH3) * 1000000)) / 10.0 + 0.0 END AS NH3
FROM m GROUP BY capital
