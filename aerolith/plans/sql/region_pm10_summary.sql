-- Readings and rounded exact mean PM10 per lookup region.
SELECT c.Region AS region, count(*) AS readings, CASE WHEN count(k.PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(k.PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(k.PM10 * 1000000) AS HUGEINT))) * 10 + count(k.PM10) * 1000000) // (2 * count(k.PM10) * 1000000)) / 10.0 + 0.0 END AS PM10
FROM (SELECT country, PM10 FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')) k JOIN country_codes c ON c.Code = k.country
GROUP BY c.Region
