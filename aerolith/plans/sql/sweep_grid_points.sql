-- Every grid point of each scheduled sweep.
WITH s AS (
  SELECT sweep_id, south, west, step,
         CASE WHEN step > 0 THEN CAST(ceil((north - south) / step) AS BIGINT) ELSE 0 END AS n_lat,
         CASE WHEN step > 0 THEN CAST(ceil((east - west) / step) AS BIGINT) ELSE 0 END AS n_lon
  FROM sweep_schedule
)
SELECT sweep_id, CAST(i AS INTEGER) AS lat_index, CAST(j AS INTEGER) AS lon_index,
       south + i * step AS lat, west + j * step AS lon
FROM s, range(0, greatest(n_lat, 0)) t1(i), range(0, greatest(n_lon, 0)) t2(j)
WHERE n_lat > 0 AND n_lon > 0
