-- Message key of every successful weather reply.
SELECT request_id, sweep_id, lat, lon,
       CASE WHEN json_extract(body, '$.sys.country') IS NULL THEN 'no country'
            WHEN json_type(body, '$.sys.country') = 'NULL' THEN NULL
            ELSE json_extract_string(body, '$.sys.country') END AS key,
       json_extract(body, '$.sys.country') IS NULL AS absent
FROM api_responses
WHERE endpoint = 'weather' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
