-- Newest reading and reading count of every exact location.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY Lat, Lon ORDER BY pollution_dt DESC, "timestamp" DESC,
                                PM10 DESC NULLS LAST, NO2 DESC NULLS LAST, country DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY Lat, Lon) AS readings
  FROM air_observations WHERE Lat IS NOT NULL AND Lon IS NOT NULL AND pollution_dt IS NOT NULL
)
SELECT Lat, Lon, country, pollution_dt, "timestamp", PM10, NO2, readings FROM r WHERE rn = 1
