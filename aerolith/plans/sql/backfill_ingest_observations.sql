-- The flat observation table from message records: one row per pollution item.
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM air_messages
), dec AS (
  SELECT topic, "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM recs
), env AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM dec
), good AS (
  SELECT *, CASE WHEN json_type(v, '$.pollution.list') = 'ARRAY' THEN CAST(json_extract(v, '$.pollution.list') AS JSON[]) END AS items
  FROM env WHERE ok
), exploded AS (
  SELECT g.*, unnest(items) AS item FROM good g WHERE len(items) > 0
)
SELECT "timestamp",
       "key" AS country,
       CASE WHEN json_type(v, '$.weather.name') = 'VARCHAR' THEN json_extract_string(v, '$.weather.name') WHEN json_type(v, '$.weather.name') <> 'NULL' THEN CAST(json_extract(v, '$.weather.name') AS VARCHAR) END AS location_name,
       CASE WHEN json_type(v, '$.pollution.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.pollution.coord.lon') AS DOUBLE) END AS Lon,
       CASE WHEN json_type(v, '$.pollution.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.pollution.coord.lat') AS DOUBLE) END AS Lat,
       CASE WHEN json_type(item, '$.components.co') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.co') AS DOUBLE) END AS CO,
       CASE WHEN json_type(item, '$.components.no') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.no') AS DOUBLE) END AS NO,
       CASE WHEN json_type(item, '$.components.no2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.no2') AS DOUBLE) END AS NO2,
       CASE WHEN json_type(item, '$.components.o3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.o3') AS DOUBLE) END AS O3,
       CASE WHEN json_type(item, '$.components.so2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.so2') AS DOUBLE) END AS SO2,
       CASE WHEN json_type(item, '$.components.pm2_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.pm2_5') AS DOUBLE) END AS PM2_5,
       CASE WHEN json_type(item, '$.components.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.pm10') AS DOUBLE) END AS PM10,
       CASE WHEN json_type(item, '$.components.nh3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.components.nh3') AS DOUBLE) END AS NH3,
       CASE WHEN json_type(item, '$.dt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(item, '$.dt') AS BIGINT) END AS pollution_dt,
       CASE WHEN json_type(v, '$.weather.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.weather.coord.lon') AS DOUBLE) END AS weather_lon,
       CASE WHEN json_type(v, '$.weather.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.weather.coord.lat') AS DOUBLE) END AS weather_lat,
       CASE WHEN json_type(v, '$.weather.weather[0].description') = 'VARCHAR' THEN json_extract_string(v, '$.weather.weather[0].description') WHEN json_type(v, '$.weather.weather[0].description') <> 'NULL' THEN CAST(json_extract(v, '$.weather.weather[0].description') AS VARCHAR) END AS weather_description,
       CASE WHEN json_type(v, '$.weather.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.weather.main.temp') AS DOUBLE) END AS temperature,
       CASE WHEN json_type(v, '$.weather.main.pressure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.main.pressure') AS INTEGER) END AS pressure,
       CASE WHEN json_type(v, '$.weather.main.humidity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.main.humidity') AS INTEGER) END AS humidity,
       CASE WHEN json_type(v, '$.weather.visibility') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.visibility') AS INTEGER) END AS visibility,
       CASE WHEN json_type(v, '$.weather.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.weather.wind.speed') AS DOUBLE) END AS wind_speed,
       CASE WHEN json_type(v, '$.weather.clouds.all') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.clouds.all') AS INTEGER) END AS cloudiness,
       CASE WHEN json_type(v, '$.weather.sys.country') = 'VARCHAR' THEN json_extract_string(v, '$.weather.sys.country') WHEN json_type(v, '$.weather.sys.country') <> 'NULL' THEN CAST(json_extract(v, '$.weather.sys.country') AS VARCHAR) END AS sys_country,
       CASE WHEN json_type(v, '$.weather.sys.sunrise') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.sys.sunrise') AS BIGINT) END AS sunrise,
       CASE WHEN json_type(v, '$.weather.sys.sunset') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.sys.sunset') AS BIGINT) END AS sunset,
       CASE WHEN json_type(v, '$.weather.timezone') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.weather.timezone') AS INTEGER) END AS timezone
FROM exploded
