-- Readings and mean PM10 and NO2 per quadrant of the sampling box.
WITH b AS (SELECT 36.11895420075611 AS s, 67.09803998799359 AS n, -5.557125374268824 AS w, 41.40564145542043 AS e)
SELECT CASE WHEN Lat IS NULL OR Lon IS NULL THEN NULL
            ELSE (CASE WHEN Lat < (n - s) / 2 + s THEN 'south' ELSE 'north' END) || '_' ||
                 (CASE WHEN Lon < (e - w) / 2 + w THEN 'west' ELSE 'east' END) END AS quadrant,
       count(*) AS readings, avg(PM10) AS avg_PM10, avg(NO2) AS avg_NO2
FROM air_observations, b WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN')
GROUP BY 1
