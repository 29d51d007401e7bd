-- The ten most recently finished sweeps, oldest first.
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
  SELECT sweep_id, count(*) FILTER (WHERE message) AS messages, count(*) FILTER (WHERE NOT message) AS failures,
         min(first_req) AS started_at, max(last_fin) AS finished_at
  FROM st GROUP BY sweep_id
), summary AS (
  SELECT s.sweep_id, coalesce(messages, 0) AS messages, coalesce(failures, 0) AS failures, started_at, finished_at,
         (epoch_us(finished_at) - epoch_us(started_at)) // 60000000 AS minutes,
         strftime(started_at AT TIME ZONE 'Europe/Warsaw', '%Y-%m-%d %H:%M:%S') AS started_local
  FROM sweep_schedule s LEFT JOIN g USING (sweep_id)
)
SELECT * FROM (SELECT * FROM summary WHERE finished_at IS NOT NULL ORDER BY finished_at DESC, sweep_id DESC LIMIT 10) ORDER BY finished_at, sweep_id
