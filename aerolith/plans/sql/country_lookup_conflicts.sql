-- Repeated or badly written codes in the country lookup.
WITH n AS (SELECT Code, Country, upper(regexp_replace(Code, '^\s+|\s+$', '', 'g')) AS norm_code FROM country_codes WHERE Code IS NOT NULL)
SELECT norm_code AS code, count(*) AS rows, count(DISTINCT Code) AS spellings, count(DISTINCT Country) AS names
FROM n GROUP BY norm_code HAVING count(*) > 1 OR count(*) FILTER (WHERE Code <> norm_code) > 0
