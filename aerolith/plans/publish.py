"""Refreshing the published result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators import observations as ops
from aerolith.sinks.results import replace_tables
from aerolith.sources.tables import read_table
from aerolith.workspace import job_dir, source_tag


def analyse(kept: DataFrame, countries: DataFrame, capitals: DataFrame) -> dict[str, DataFrame]:
    """The four published results, by table name, from kept observations and both lookups."""
    high = ops.top_k(ops.country_mean(kept, countries), "PM10", "country").select("country", "PM10")
    corr = ops.correlations(kept, nulls="zero")
    capital = ops.top_k(ops.capital_mean(kept, capitals), "NO2", "capital").select("capital", "NO2")
    cells = ops.cell_means(kept, ("PM10",), prefix="avg_").select("lat_int", "lon_int", "avg_PM10")
    return {"HighPollution": high, "Correlation": corr, "CapitalPollution": capital,
            "Distribution": cells.orderBy(F.col("lat_int").asc_nulls_first(), F.col("lon_int").asc_nulls_first())}


def analysis_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four published results, all derived from one read of each input.

    The observation DataFrame is created once; its file listing is fixed at
    creation, so every result sees the same snapshot of an append-only table.
    """
    kept = ops.kept_observations(read_table(spark, data_dir, "air_observations"))
    return analyse(kept, read_table(spark, data_dir, "country_codes"), read_table(spark, data_dir, "capital_cities"))


def refresh_result_tables(spark: SparkSession, data_dir: str, location: str | None = None,
                          fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Recompute the four analyses and replace the published tables.

    Returns one row per table with the rows it holds afterwards.
    """
    target = location or job_dir(spark, "published", source_tag(spark, data_dir))
    return replace_tables(spark, analysis_results(spark, data_dir), target, fmt, options)


def ranked_capitals(spark: SparkSession, location: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The published capital ranking read back in full, highest NO2 first."""
    from aerolith.sources.tables import read_result_table

    table = read_result_table(spark, location, "CapitalPollution", fmt, options)
    return table.orderBy(F.col("NO2").desc_nulls_last(), F.col("capital").asc_nulls_last())


def ranked_countries(spark: SparkSession, location: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """The published country ranking read back in full, highest PM10 first."""
    from aerolith.sources.tables import read_result_table

    table = read_result_table(spark, location, "HighPollution", fmt, options)
    return table.orderBy(F.col("PM10").desc_nulls_last(), F.col("country").asc_nulls_last())


def published_correlation_grid(spark: SparkSession, location: str, fmt: str = "parquet",
                               options: dict[str, str] | None = None) -> DataFrame:
    """The chart grid (x, y, bubble size) from the published correlation table."""
    from aerolith.sources.tables import read_result_table

    return ops.correlation_grid(read_result_table(spark, location, "Correlation", fmt, options))
