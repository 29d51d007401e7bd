-- Records, value bytes and share of all rows per partition and key.
SELECT "partition", decode("key") AS "key", count(*) AS records,
       coalesce(sum(octet_length("value")), 0) AS value_bytes,
       count(*) / (SELECT count(*) FROM air_messages) AS share
FROM air_messages GROUP BY "partition", "key"
