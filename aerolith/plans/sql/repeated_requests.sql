-- Points requested more than once per endpoint within a sweep.
SELECT sweep_id, lat, lon, endpoint, count(*) AS requests,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       arg_max(request_id, (requested_at, request_id)) AS last_request_id,
       count(*) FILTER (WHERE status = 200) AS ok
FROM api_responses GROUP BY sweep_id, lat, lon, endpoint HAVING count(*) > 1
