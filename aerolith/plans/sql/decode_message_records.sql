-- Record key and value decoded as UTF-8 with the record time.
SELECT decode("key") AS "key", "timestamp", decode("value") AS "value" FROM air_messages
