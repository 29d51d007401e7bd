-- Every reported weather condition with record and first-position counts.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM recs
), env AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM dec
), good AS (
  SELECT *, CASE WHEN json_type(v, '$.pollution.list') = 'ARRAY' THEN CAST(json_extract(v, '$.pollution.list') AS JSON[]) END AS items
  FROM env WHERE ok
), conds AS (
  SELECT topic, "partition", "offset", CAST(json_extract(v, '$.weather.weather') AS JSON[]) AS cs FROM good
  WHERE json_type(v, '$.weather.weather') = 'ARRAY'
), each AS (
  SELECT topic, "partition", "offset", unnest(cs) AS c, unnest(range(len(cs))) AS pos FROM conds
), typed AS (
  SELECT topic, "partition", "offset", pos, CASE WHEN json_type(c, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(c, '$.id') AS INTEGER) END AS condition_id,
         CASE WHEN json_type(c, '$.main') = 'VARCHAR' THEN json_extract_string(c, '$.main') WHEN json_type(c, '$.main') <> 'NULL' THEN CAST(json_extract(c, '$.main') AS VARCHAR) END AS main, CASE WHEN json_type(c, '$.description') = 'VARCHAR' THEN json_extract_string(c, '$.description') WHEN json_type(c, '$.description') <> 'NULL' THEN CAST(json_extract(c, '$.description') AS VARCHAR) END AS description FROM each
)
SELECT condition_id, main, description, count(*) AS conditions,
       count(DISTINCT (topic, "partition", "offset")) AS records, count(*) FILTER (WHERE pos = 0) AS "first"
FROM typed GROUP BY ALL
