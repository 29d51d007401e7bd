"""Time-series jobs over the analysed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators import state, timeseries as ops
from aerolith.operators.observations import kept_observations
from aerolith.sources.tables import read_table


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_observations(read_table(spark, data_dir, "air_observations"))


def daily_country_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and rounded mean PM10 per country and UTC day."""
    return ops.daily_means(_kept(spark, data_dir))


def monthly_country_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of every pollutant per country."""
    return ops.monthly_means(_kept(spark, data_dir))


def rolling_7day_country_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean PM10 per country and day."""
    return ops.rolling_mean(_kept(spark, data_dir), 7)


def pm10_exceedance_days(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Days whose mean PM10 exceeded ``limit``, per country."""
    return ops.exceedance_days(_kept(spark, data_dir), limit)


def pm10_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of daily mean PM10 per country, units per day."""
    return ops.trend(_kept(spark, data_dir))


def day_night_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 and NO2 by daylight and night, per country."""
    return ops.day_night(_kept(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10, NO2 and O3 by local hour of measurement."""
    return ops.hour_of_day(_kept(spark, data_dir))


def country_month_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PM10 rank per country and its change since the month before."""
    return ops.month_rank_change(_kept(spark, data_dir))


def latest_reading_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading of every sampled location (all rows, no exclusion)."""
    return state.latest_per_location(read_table(spark, data_dir, "air_observations"))
