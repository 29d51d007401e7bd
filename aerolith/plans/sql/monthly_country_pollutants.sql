-- Monthly mean of every pollutant per country.
SELECT country, date_trunc('month', (DATE '1970-01-01' + CAST(floor(pollution_dt / 86400) AS INTEGER)))::DATE AS month, count(*) AS readings, avg(CO) AS CO, avg(NO) AS NO, avg(NO2) AS NO2, avg(O3) AS O3, avg(SO2) AS SO2, avg(PM2_5) AS PM2_5, avg(PM10) AS PM10, avg(NH3) AS NH3
FROM air_observations WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND pollution_dt IS NOT NULL GROUP BY 1, 2
