-- Request outcomes per sweep and endpoint.
SELECT sweep_id, endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       (count(*) - count(*) FILTER (WHERE status = 200)) / count(*) AS error_rate
FROM api_responses GROUP BY sweep_id, endpoint
