-- Analysed country codes with no exact row in the lookup.
SELECT country, count(*) AS rows FROM air_observations
WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND country NOT IN (SELECT Code FROM country_codes WHERE Code IS NOT NULL)
GROUP BY country
