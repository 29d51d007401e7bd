-- Readings and rounded exact mean PM10 per country and UTC day.
SELECT country, (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)) AS day, count(*) AS readings, CASE WHEN count(PM10) = 0 THEN NULL ELSE sign(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(PM10 * 1000000) AS HUGEINT))) * 10 + count(PM10) * 1000000) // (2 * count(PM10) * 1000000)) / 10.0 + 0.0 END AS avg_PM10
FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL GROUP BY 1, 2
