"""Data-quality reports on observations and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.text import normalise_spaces, strip_blanks
from aerolith.functions.time import floor_unix_seconds
from aerolith.operators.broadcast import bounded_broadcast


def null_profile(obs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows and NULL count of every column, one scan, one row per column."""
    cols = list(columns or obs.columns)
    stats = obs.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ])
    return stats.select(F.inline(rows))


def duplicate_rows_by_country(obs: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per country value.

    Copies collapse in the map-side partial aggregation, so even a group of
    copies holding a large share of the table shuffles one row per task.
    """
    copies = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("country").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def distinct_rows(obs: DataFrame) -> DataFrame:
    """The table without exact repeats (NULL equals NULL)."""
    return obs.distinct()


def late_rows_by_country(obs: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Rows that landed more than ``late_after_s`` after measurement, per country."""
    lag = floor_unix_seconds("timestamp") - F.col("pollution_dt")
    return obs.select("country", lag.alias("lag_s")).groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def lookup_conflicts(countries: DataFrame) -> DataFrame:
    """Country codes that repeat or are written with blanks or lower case."""
    # Column names resolve case-insensitively, so the normalised code is
    # carried as _norm until the end.
    norm = countries.where(F.col("Code").isNotNull()).select(
        F.col("Code").alias("_raw"), F.col("Country").alias("_name"),
        F.upper(strip_blanks("Code")).alias("_norm"),
    )
    g = norm.groupBy("_norm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_raw").alias("spellings"),
        F.count_distinct("_name").alias("names"),
        F.count_if(F.col("_raw") != F.col("_norm")).alias("_miswritten"),
    )
    return g.where((F.col("rows") > 1) | (F.col("_miswritten") > 0)).select(
        F.col("_norm").alias("code"), "rows", "spellings", "names"
    )


def unmatched_codes(kept: DataFrame, countries: DataFrame) -> DataFrame:
    """Observation country codes with no exact row in the lookup, with row counts."""
    codes = countries.select(F.col("Code").alias("country")).where(F.col("country").isNotNull()).distinct()
    missing = kept.select("country").join(bounded_broadcast(codes), "country", "left_anti")
    return missing.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


def description_pm10(kept: DataFrame) -> DataFrame:
    """Readings and mean PM10 per normalised weather description."""
    desc = normalise_spaces("weather_description")
    return kept.select(F.when(desc != "", desc).alias("description"), "PM10").groupBy("description").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("PM10").alias("avg_PM10")
    )


def location_names(obs: DataFrame) -> DataFrame:
    """Distinct trimmed place names and unnamed readings per country."""
    name = strip_blanks("location_name")
    rows = obs.where(F.col("country").isNotNull()).select("country", name.alias("name"))
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("name") != "", F.col("name"))).alias("names"),
        F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("unnamed"),
    ).select("country", "rows", "names", "unnamed")


def coordinate_mismatch(obs: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Readings whose weather coordinates differ from the pollution ones."""
    comparable = (F.col("Lat").isNotNull() & F.col("Lon").isNotNull()
                  & F.col("weather_lat").isNotNull() & F.col("weather_lon").isNotNull())
    gap = F.when(comparable, F.greatest(F.abs(F.col("weather_lat") - F.col("Lat")),
                                        F.abs(F.col("weather_lon") - F.col("Lon"))))
    return obs.select("country", gap.alias("gap")).groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("gap").alias("comparable"),
        F.count_if(F.col("gap") > tolerance).alias("mismatched"),
        F.max("gap").alias("max_gap"),
    )


def country_extents(obs: DataFrame) -> DataFrame:
    """Readings, distinct locations and coordinate extremes per country code."""
    rows = obs.where(F.col("country").isNotNull()).select("country", "Lat", "Lon")
    per_location = rows.groupBy("country", "Lat", "Lon").agg(F.count(F.lit(1)).alias("n"))
    located = F.col("Lat").isNotNull() & F.col("Lon").isNotNull()
    return per_location.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count_if(located).alias("locations"),
        F.min("Lat").alias("min_lat"), F.max("Lat").alias("max_lat"),
        F.min("Lon").alias("min_lon"), F.max("Lon").alias("max_lon"),
    )
