-- Planned, requested and message points per sweep.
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
), g AS (
  SELECT sweep_id, count(*) AS requested_points, count(*) FILTER (WHERE message) AS message_points FROM st GROUP BY sweep_id
), e AS (
  SELECT sweep_id,
         CASE WHEN step > 0 AND north > south AND east > west
              THEN CAST(ceil((north - south) / step) * ceil((east - west) / step) AS BIGINT) ELSE 0 END AS expected_points
  FROM sweep_schedule
)
SELECT sweep_id, expected_points, coalesce(requested_points, 0) AS requested_points,
       coalesce(message_points, 0) AS message_points,
       CASE WHEN expected_points = 0 THEN NULL ELSE coalesce(message_points, 0) / expected_points END AS coverage
FROM e LEFT JOIN g USING (sweep_id)
