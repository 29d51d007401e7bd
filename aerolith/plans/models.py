"""Model jobs: air-quality classifier, location clusters and PM10 forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators import learning
from aerolith.operators.observations import kept_observations
from aerolith.sources.tables import read_table


def aqi_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pollution items scored by an air-quality-index classifier."""
    return learning.aqi_classifier(read_table(spark, data_dir, "air_messages"))


def pollution_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Sampled locations grouped into ``k`` pollutant-profile clusters."""
    return learning.profile_clusters(kept_observations(read_table(spark, data_dir, "air_observations")), k)


def pm10_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's forecast mean PM10 for the day after its latest day."""
    return learning.forecast_next_day(kept_observations(read_table(spark, data_dir, "air_observations")))
