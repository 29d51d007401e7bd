-- Distinct place names and unnamed readings per country.
WITH n AS (SELECT country, regexp_replace(location_name, '^\s+|\s+$', '', 'g') AS name FROM air_observations WHERE country IS NOT NULL)
SELECT country, count(*) AS rows, count(DISTINCT CASE WHEN name <> '' THEN name END) AS names,
       count(*) FILTER (WHERE name IS NULL OR name = '') AS unnamed
FROM n GROUP BY country
