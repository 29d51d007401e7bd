-- Record positions delivered more than once.
SELECT topic, "partition", "offset", decode(any_value("key")) AS "key", min("timestamp") AS "timestamp", count(*) AS copies
FROM air_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
