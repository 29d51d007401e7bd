"""The four published analyses and their companions.

* countries with the highest mean PM10 (and the full ranking),
* weather/pollutant correlations (zero-filled and pairwise),
* capitals with the highest mean NO2 (and the full ranking),
* mean PM10 per 0.1-degree map cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.config import POLLUTANTS
from aerolith.functions.numeric import exact_mean
from aerolith.functions.time import day_of_unix_seconds
from aerolith.operators.broadcast import bounded_broadcast
from aerolith.operators import observations as ops
from aerolith.sources.tables import read_table


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kept_observations(read_table(spark, data_dir, "air_observations"))


def country_exclusion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis view: observations of non-excluded, non-NULL country codes."""
    return _kept(spark, data_dir)


def top_countries_pm10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries (by lookup name) with the highest mean PM10."""
    means = ops.country_mean(_kept(spark, data_dir), read_table(spark, data_dir, "country_codes"))
    return ops.top_k(means, "PM10", "country", k).select("country", "PM10")


def country_pm10_ranking_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country by mean PM10, with a distinct 1-based rank."""
    means = ops.country_mean(_kept(spark, data_dir), read_table(spark, data_dir, "country_codes"))
    return ops.rank_all(means, "PM10", "country").select("country", "PM10", "rank")


def weather_pollution_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson coefficients of the 37 weather/pollutant pairs, NULLs as 0."""
    return ops.correlations(_kept(spark, data_dir), nulls="zero")


def correlations_pairwise_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 coefficients over rows where both values are present, with n."""
    return ops.correlations(_kept(spark, data_dir), nulls="pairwise", with_count="n").select(
        "weatherFactor", "pollutionFactor", "n", "pearson"
    )


def correlation_strength_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 coefficients laid on an integer grid with a bubble size."""
    return ops.correlation_grid(weather_pollution_correlations(spark, data_dir))


def top_capitals_no2(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` capitals with the highest mean NO2 within +-0.1 degree."""
    means = ops.capital_mean(_kept(spark, data_dir), read_table(spark, data_dir, "capital_cities"))
    return ops.top_k(means, "NO2", "capital", k).select("capital", "NO2")


def capital_no2_ranking_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capital with nearby readings by mean NO2, with matches and rank."""
    means = ops.capital_mean(_kept(spark, data_dir), read_table(spark, data_dir, "capital_cities"),
                             with_matches=True)
    return ops.rank_all(means, "NO2", "capital").select("capital", "NO2", "matches", "rank")


def capital_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched readings and every pollutant's mean per capital."""
    return ops.capital_profile(_kept(spark, data_dir), read_table(spark, data_dir, "capital_cities")).select(
        "capital", "matches", *POLLUTANTS
    )


def pm10_distribution_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM10 per 0.1-degree cell, sorted by latitude then longitude."""
    cells = ops.cell_means(_kept(spark, data_dir), ("PM10",), prefix="avg_")
    return cells.orderBy(F.col("lat_int").asc_nulls_first(), F.col("lon_int").asc_nulls_first()).select(
        "lat_int", "lon_int", "avg_PM10"
    )


def cell_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and every pollutant's mean per 0.1-degree cell."""
    return ops.cell_means(_kept(spark, data_dir), POLLUTANTS, with_readings=True).select(
        "lat_int", "lon_int", "readings", *POLLUTANTS
    )


def region_pm10_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean PM10 per lookup region (the country lookup's ``Region``).

    Same kept rows and exact-code join as the country ranking, grouped one
    level up; a code listed twice counts its rows twice.
    """
    kept = _kept(spark, data_dir).select("country", "PM10")
    lookup = read_table(spark, data_dir, "country_codes").select(
        F.col("Code").alias("_code"), F.col("Region").alias("region")
    )
    joined = kept.join(bounded_broadcast(lookup), F.col("country") == F.col("_code"))
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("readings"), exact_mean("PM10").alias("PM10")
    )


def capital_daily_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched readings and mean NO2 per capital and UTC day of measurement."""
    kept = _kept(spark, data_dir).where(F.col("pollution_dt").isNotNull()).select(
        "Lat", "Lon", "NO2", "pollution_dt"
    )
    matched = ops.capital_matches(kept, read_table(spark, data_dir, "capital_cities"))
    return matched.groupBy("capital", day_of_unix_seconds("pollution_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), exact_mean("NO2").alias("NO2")
    )
