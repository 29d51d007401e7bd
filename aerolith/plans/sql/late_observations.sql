-- Rows landed more than an hour after measurement, per country.
WITH r AS (SELECT country, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - pollution_dt AS lag_s FROM air_observations)
SELECT country, count(*) AS rows, count(*) FILTER (WHERE lag_s > 3600) AS late, max(lag_s) AS max_lag_s FROM r GROUP BY country
