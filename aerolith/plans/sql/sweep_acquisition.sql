-- Every planned grid point with the message its latest recorded replies give.
WITH s AS (
  SELECT sweep_id, south, west, step,
         CASE WHEN step > 0 THEN CAST(ceil((north - south) / step) AS BIGINT) ELSE 0 END AS n_lat,
         CASE WHEN step > 0 THEN CAST(ceil((east - west) / step) AS BIGINT) ELSE 0 END AS n_lon
  FROM sweep_schedule
), planned AS (
  SELECT sweep_id, CAST(i AS INTEGER) AS lat_index, CAST(j AS INTEGER) AS lon_index, south + i * step AS lat, west + j * step AS lon
  FROM s, range(0, greatest(n_lat, 0)) t1(i), range(0, greatest(n_lon, 0)) t2(j)
), latest AS (
  SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM api_responses QUALIFY row_number() OVER (PARTITION BY sweep_id, lat, lon, endpoint ORDER BY requested_at DESC, request_id DESC) = 1
), p AS (SELECT * FROM latest WHERE endpoint = 'air_pollution' AND ok
), w AS (
  SELECT *, json_type(body, '$.sys.country') AS kind FROM latest WHERE endpoint = 'weather' AND ok
  AND coalesce(json_type(body, '$.sys'), 'OBJECT') = 'OBJECT' AND coalesce(json_type(body, '$.sys.country'), 'NULL') IN ('VARCHAR', 'NULL')
), joined AS (
  SELECT planned.*, w.body IS NOT NULL AND p.body IS NOT NULL AS sent, w.kind, p.body AS p_body, w.body AS w_body
  FROM planned LEFT JOIN p USING (sweep_id, lat, lon) LEFT JOIN w USING (sweep_id, lat, lon)
)
SELECT sweep_id, lat_index, lon_index, lat, lon, sent,
       CASE WHEN sent THEN CASE WHEN kind IS NULL THEN 'no country' WHEN kind = 'VARCHAR' THEN json_extract_string(w_body, '$.sys.country') END END AS key,
       CASE WHEN sent THEN '{"pollution":' || p_body || ',"weather":' || w_body || '}' END AS value
FROM joined
