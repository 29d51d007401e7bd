-- Place name and country per point from its latest reverse-geocode reply.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sweep_id, lat, lon ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM api_responses WHERE endpoint = 'reverse'
)
SELECT sweep_id, lat, lon, json_array_length(body) > 0 AS found,
       json_extract_string(body, '$[0].name') AS name, json_extract_string(body, '$[0].country') AS country,
       CAST(json_extract(body, '$[0].lat') AS DOUBLE) AS place_lat, CAST(json_extract(body, '$[0].lon') AS DOUBLE) AS place_lon
FROM ranked WHERE rn = 1 AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
