"""Approximate summaries, sampling, per-country statistics and regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators import approx, models
from aerolith.operators.observations import kept_observations
from aerolith.sources.tables import read_table


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_observations")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_observations(_obs(spark, data_dir))


def approx_pm10_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PM10 median, 90th and 99th percentile per country."""
    return approx.pm10_quantiles(_kept(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sampled locations per country."""
    return approx.distinct_locations(_obs(spark, data_dir))


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequently reported place names."""
    return approx.heavy_names(_obs(spark, data_dir))


def stratified_sample_by_country(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                 seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of analysed rows within every country."""
    return approx.stratified_sample(_kept(spark, data_dir), fraction, seed)


def pm10_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of PM10 on the six weather factors."""
    return models.weather_regression(_kept(spark, data_dir))


def pm10_anomalies_zscore(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Readings with PM10 more than three standard deviations from the country mean."""
    return models.zscore_anomalies(_kept(spark, data_dir), threshold)


def correlations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 weather/pollutant coefficients for every country."""
    return models.country_correlations(_kept(spark, data_dir))


def missing_pm10_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observations with missing PM10 filled from the cell or country mean."""
    return models.impute_pm10(_obs(spark, data_dir))
