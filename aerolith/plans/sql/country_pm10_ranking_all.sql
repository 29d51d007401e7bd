-- Every country by rounded exact mean PM10 with a distinct rank.
WITH m AS (
WITH kept AS (
  SELECT country, PM10 FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
), joined AS (
  SELECT c.Country AS country, k.PM10 FROM kept k JOIN country_codes c ON c.Code = k.country
)
SELECT country, CASE WHEN count(PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * 10 + count(PM10) * 1000000) // (2 * count(PM10) * 1000000)) / 10.0 + 0.0 END AS PM10
FROM joined GROUP BY country
)
SELECT country, PM10, CAST(row_number() OVER (ORDER BY PM10 DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS rank FROM m
