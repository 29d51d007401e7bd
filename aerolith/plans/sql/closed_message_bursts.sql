-- Bursts that are over: the latest record came more than 120 seconds after their end.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", decode("key") AS "key" FROM air_messages),
o AS (SELECT *, lag("timestamp") OVER (ORDER BY "timestamp") AS prev FROM recs),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 120000000 THEN 1 ELSE 0 END)
                  OVER (ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS burst FROM o),
b AS (
SELECT min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS records, count(DISTINCT "key") AS keys
FROM s GROUP BY burst
)
SELECT * FROM b WHERE epoch_us(burst_end) + 120000000 < (SELECT epoch_us(max("timestamp")) FROM air_messages)
