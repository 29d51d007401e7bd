-- Readings and mean PM10 per country key over the streamed observations.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM recs
), env AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM dec
), good AS (
  SELECT *, CASE WHEN json_type(v, '$.pollution.list') = 'ARRAY' THEN CAST(json_extract(v, '$.pollution.list') AS JSON[]) END AS items
  FROM env WHERE ok
), exploded AS (
  SELECT g."key" AS country, unnest(items) AS item FROM good g WHERE len(items) > 0
), obs AS (
  SELECT country, CASE WHEN json_type(item, '$.components.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN CAST(json_extract(item, '$.components.pm10') AS DOUBLE) END AS PM10
  FROM exploded
)
SELECT country, count(*) AS readings, count(PM10) AS pm10_readings, avg(PM10) AS avg_PM10 FROM obs GROUP BY country
