-- Records that give no observation row, with the reason.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM recs
), env AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM dec
), good AS (
  SELECT *, CASE WHEN json_type(v, '$.pollution.list') = 'ARRAY' THEN CAST(json_extract(v, '$.pollution.list') AS JSON[]) END AS items
  FROM env
)
SELECT topic, "partition", "offset", "key", v AS "value",
       CASE WHEN NOT ok THEN 'not_json' ELSE 'no_items' END AS reason
FROM good WHERE NOT ok OR items IS NULL OR len(items) = 0
