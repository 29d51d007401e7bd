-- Records and value bytes per key in hourly windows of record time.
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages)
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
       decode("key") AS "key", count(*) AS records, coalesce(sum(octet_length("value")), 0) AS value_bytes
FROM recs GROUP BY 1, 2, 3
