-- Per key: parsed messages, late arrivals and the worst lateness.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM recs
), env AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM dec
), good AS (
  SELECT *, CASE WHEN json_type(v, '$.pollution.list') = 'ARRAY' THEN CAST(json_extract(v, '$.pollution.list') AS JSON[]) END AS items
  FROM env WHERE ok
), per AS (
  SELECT "key", CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT)
         - list_max(list_transform(items, lambda i: CASE WHEN json_type(i, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(i, '$.dt') AS BIGINT) END)) AS lateness_s
  FROM good
)
SELECT "key", count(*) AS records, count(*) FILTER (WHERE lateness_s > 3600) AS late, max(lateness_s) AS max_lateness_s
FROM per WHERE lateness_s IS NOT NULL GROUP BY "key"
