-- Pollution items per key and air-quality index.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM recs
), env AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM dec
), good AS (
  SELECT *, CASE WHEN json_type(v, '$.pollution.list') = 'ARRAY' THEN CAST(json_extract(v, '$.pollution.list') AS JSON[]) END AS items
  FROM env WHERE ok
), exploded AS (SELECT "key", unnest(items) AS item FROM good WHERE len(items) > 0)
SELECT "key", CASE WHEN json_type(item, '$.main.aqi') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(item, '$.main.aqi') AS INTEGER) END AS aqi, count(*) AS items
FROM exploded GROUP BY ALL
