-- The observation table without exact repeats.
SELECT DISTINCT * FROM air_observations
