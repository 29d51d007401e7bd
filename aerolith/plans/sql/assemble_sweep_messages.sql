-- One keyed message per point whose latest pollution and weather replies succeed.
WITH r AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS ok FROM api_responses
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sweep_id, lat, lon, endpoint ORDER BY requested_at DESC, request_id DESC) AS rn FROM r
), pts AS (
  SELECT sweep_id, lat, lon, min(requested_at) AS first_req, max(finished_at) AS last_fin FROM api_responses GROUP BY sweep_id, lat, lon
), p AS (SELECT * FROM ranked WHERE rn = 1 AND endpoint = 'air_pollution'),
w AS (SELECT * FROM ranked WHERE rn = 1 AND endpoint = 'weather'),
st AS (
  SELECT pts.*, p.ok AS p_ok, w.ok AS w_ok, p.status AS p_status, w.status AS w_status,
         p.error AS p_error, w.error AS w_error, p.body AS p_body, w.body AS w_body,
         coalesce(p.ok, false) AND coalesce(w.ok, false) AS message
  FROM pts LEFT JOIN p USING (sweep_id, lat, lon) LEFT JOIN w USING (sweep_id, lat, lon)
)
SELECT sweep_id, lat, lon,
       CASE WHEN json_extract(w_body, '$.sys.country') IS NULL THEN 'no country'
            WHEN json_type(w_body, '$.sys.country') = 'NULL' THEN NULL
            ELSE json_extract_string(w_body, '$.sys.country') END AS key,
       '{"pollution":' || p_body || ',"weather":' || w_body || '}' AS value
FROM st WHERE message
