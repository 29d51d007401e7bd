-- Messages sent more than once: equal key and value bytes at different offsets.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages)
SELECT decode("key") AS "key", decode("value") AS "value", count(*) AS copies,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM recs GROUP BY "key", "value" HAVING count(*) >= 2
