-- Observations of non-excluded, non-NULL country codes, all 27 columns.
SELECT * FROM air_observations
WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
