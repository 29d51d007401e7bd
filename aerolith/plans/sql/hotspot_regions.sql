-- Hot one-degree cells (mean PM10 above 30) labelled by the smallest cell of their 8-connected region.
WITH RECURSIVE hot AS (
  SELECT CAST(floor(Lat) AS INTEGER) AS cell_lat, CAST(floor(Lon) AS INTEGER) AS cell_lon, avg(PM10) AS mean_pm10
  FROM air_observations
  WHERE country IS NOT NULL AND country NOT IN ('DZ', 'IQ', 'TN') AND Lat IS NOT NULL AND Lon IS NOT NULL
  GROUP BY 1, 2
  HAVING avg(PM10) > 30.0
), edges AS (
  SELECT a.cell_lat AS a_lat, a.cell_lon AS a_lon, b.cell_lat AS b_lat, b.cell_lon AS b_lon
  FROM hot a JOIN hot b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reach(cell_lat, cell_lon, r_lat, r_lon) AS (
  SELECT cell_lat, cell_lon, cell_lat, cell_lon FROM hot
  UNION
  SELECT e.b_lat, e.b_lon, r.r_lat, r.r_lon
  FROM reach r JOIN edges e ON e.a_lat = r.cell_lat AND e.a_lon = r.cell_lon
), lab AS (
  SELECT cell_lat, cell_lon, arg_min(r_lat, (r_lat, r_lon)) AS region_lat, arg_min(r_lon, (r_lat, r_lon)) AS region_lon
  FROM reach GROUP BY cell_lat, cell_lon
)
SELECT h.cell_lat, h.cell_lon, h.mean_pm10, l.region_lat, l.region_lon,
       count(*) OVER (PARTITION BY l.region_lat, l.region_lon) AS region_cells
FROM hot h JOIN lab l USING (cell_lat, cell_lon)
