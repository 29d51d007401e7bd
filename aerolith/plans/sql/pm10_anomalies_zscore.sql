-- Readings more than three population standard deviations from their country's mean PM10.
WITH r AS (SELECT * FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND PM10 IS NOT NULL),
s AS (SELECT country, avg(PM10) AS m, stddev_pop(PM10) AS sd FROM r GROUP BY country)
SELECT "timestamp", country, Lat, Lon, pollution_dt, PM10, (PM10 - m) / sd AS z
FROM r JOIN s USING (country) WHERE sd > 0 AND abs((PM10 - m) / sd) > 3
