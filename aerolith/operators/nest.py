"""Observation rows back into message records (the inverse of flattening).

Useful to replay a landed table through the ingest path, for example to
rebuild it with a changed schema, and to test that flattening loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observations_to_records(obs: DataFrame, topic: str = "air-quality") -> DataFrame:
    """One record per observation row, key = country, value = JSON envelope.

    Offsets are unique per row (partition 0); the record time is the
    observation's ``timestamp``.
    """
    pollution = F.struct(
        F.struct(F.col("Lon").alias("lon"), F.col("Lat").alias("lat")).alias("coord"),
        F.array(F.struct(
            F.struct(
                F.col("CO").alias("co"), F.col("NO").alias("no"), F.col("NO2").alias("no2"),
                F.col("O3").alias("o3"), F.col("SO2").alias("so2"), F.col("PM2_5").alias("pm2_5"),
                F.col("PM10").alias("pm10"), F.col("NH3").alias("nh3"),
            ).alias("components"),
            F.col("pollution_dt").alias("dt"),
        )).alias("list"),
    )
    weather = F.struct(
        F.struct(F.col("weather_lon").alias("lon"), F.col("weather_lat").alias("lat")).alias("coord"),
        F.when(F.col("weather_description").isNotNull(),
               F.array(F.struct(F.col("weather_description").alias("description")))).otherwise(F.array())
        .alias("weather"),
        F.struct(F.col("temperature").alias("temp"), F.col("pressure").alias("pressure"),
                 F.col("humidity").alias("humidity")).alias("main"),
        F.col("visibility").alias("visibility"),
        F.struct(F.col("wind_speed").alias("speed")).alias("wind"),
        F.struct(F.col("cloudiness").alias("all")).alias("clouds"),
        F.struct(F.col("sys_country").alias("country"), F.col("sunrise").alias("sunrise"),
                 F.col("sunset").alias("sunset")).alias("sys"),
        F.col("timezone").alias("timezone"),
        F.col("location_name").alias("name"),
    )
    envelope = F.to_json(F.struct(pollution.alias("pollution"), weather.alias("weather")))
    return obs.select(
        F.col("country").cast("binary").alias("key"),
        envelope.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.col("timestamp"),
        F.lit(0).alias("timestampType"),
    )
