-- PM10 and NO2 in daylight and at night per country.
SELECT country, CASE WHEN sunrise <= pollution_dt AND pollution_dt < sunset THEN 'day' ELSE 'night' END AS period,
       count(*) AS readings, avg(PM10) AS avg_PM10, avg(NO2) AS avg_NO2
FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL
GROUP BY 1, 2
