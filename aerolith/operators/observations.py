"""Observation-table analytics: exclusion, lookups, means, rankings, cells.

All functions take and return DataFrames. Means that are published rounded
use the exact integer form of :func:`aerolith.functions.exact_mean`, so the
result does not depend on how Spark splits the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.config import (
    CAPITAL_RADIUS,
    CELL_DIGITS,
    CORRELATION_PAIRS,
    EXCLUDED_COUNTRY_CODES,
    MEAN_DIGITS,
    POLLUTANTS,
    TOP_K,
)
from aerolith.functions.numeric import decimal_text_to_double, exact_mean, round_half_away, safe_pearson
from aerolith.operators.broadcast import bounded_broadcast


# ---------------------------------------------------------------- filters

def kept_observations(obs: DataFrame, excluded: Sequence[str] = EXCLUDED_COUNTRY_CODES) -> DataFrame:
    """Rows analysed by every report: a country code that is not excluded.

    NULL codes drop out; 'no country' and any other text stay. The predicate
    reaches the Parquet scan.
    """
    return obs.where(F.col("country").isNotNull() & ~F.col("country").isin(list(excluded)))


# ---------------------------------------------------------------- lookups

def country_names(obs: DataFrame, countries: DataFrame) -> DataFrame:
    """Inner join of observations to country names on the exact code.

    Unknown codes drop out and a code listed n times repeats each row n
    times. The lookup's ``Country`` comes out as ``country_name``.
    """
    lookup = countries.select(F.col("Code").alias("_code"), F.col("Country").alias("country_name"))
    return obs.join(bounded_broadcast(lookup), F.col("country") == F.col("_code"), "inner").drop("_code")


def parsed_capitals(capitals: DataFrame) -> DataFrame:
    """Capitals with numeric coordinates (``lat``, ``lng``; NULL if unreadable)."""
    return capitals.select(
        "*",
        decimal_text_to_double("capital_lat").alias("lat"),
        decimal_text_to_double("capital_lng").alias("lng"),
    )


def capital_matches(obs: DataFrame, capitals: DataFrame, radius: float = CAPITAL_RADIUS) -> DataFrame:
    """Readings inside each capital's box of +-``radius`` degrees, bounds included.

    A band join planned as an equi-join: space is cut into cells of width
    ``2 * radius``; each capital is listed under every cell its box touches
    (at most two per axis), each reading under its one cell, and the exact
    ``between`` tests run on the equi-joined pairs. A reading in two boxes
    matches both capitals; no pair can appear twice. Adds ``capital``.
    """
    width = 2.0 * radius
    caps = parsed_capitals(capitals).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    caps = caps.select(
        F.col("capital"),
        (F.col("lat") - radius).alias("lat_lo"), (F.col("lat") + radius).alias("lat_hi"),
        (F.col("lng") - radius).alias("lng_lo"), (F.col("lng") + radius).alias("lng_hi"),
    )
    caps = caps.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("lat_lo") / width), F.floor(F.col("lat_hi") / width))).alias("_ci"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("lng_lo") / width), F.floor(F.col("lng_hi") / width))).alias("_cj"),
    )
    readings = obs.where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull()).select(
        "*", F.floor(F.col("Lat") / width).alias("_ci"), F.floor(F.col("Lon") / width).alias("_cj")
    )
    joined = readings.join(bounded_broadcast(caps), ["_ci", "_cj"], "inner")
    inside = F.col("Lat").between(F.col("lat_lo"), F.col("lat_hi")) & F.col("Lon").between(
        F.col("lng_lo"), F.col("lng_hi")
    )
    return joined.where(inside).drop("_ci", "_cj", "lat_lo", "lat_hi", "lng_lo", "lng_hi")


# ---------------------------------------------------------------- rankings

def top_k(df: DataFrame, value: str, name: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (NULL last), ties by smaller name."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(k)


def rank_all(df: DataFrame, value: str, name: str, rank_col: str = "rank") -> DataFrame:
    """Distinct 1-based ranks by ``value`` descending (NULL last), then name.

    Meant for aggregated groups (countries, capitals): the ranking window
    has no partition key, so the input must be bounded by the lookup size.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def country_mean(kept: DataFrame, countries: DataFrame, measure: str = "PM10",
                 digits: int = MEAN_DIGITS) -> DataFrame:
    """Rounded exact mean of ``measure`` per country name."""
    named = country_names(kept.select("country", measure), countries)
    return named.groupBy(F.col("country_name").alias("country")).agg(
        exact_mean(measure, digits).alias(measure)
    )


def capital_mean(kept: DataFrame, capitals: DataFrame, measure: str = "NO2",
                 digits: int = MEAN_DIGITS, radius: float = CAPITAL_RADIUS,
                 with_matches: bool = False) -> DataFrame:
    """Rounded exact mean of ``measure`` per capital among matched readings."""
    matched = capital_matches(kept.select("Lat", "Lon", measure), capitals, radius)
    aggs = [exact_mean(measure, digits).alias(measure)]
    if with_matches:
        aggs.append(F.count(F.lit(1)).alias("matches"))
    return matched.groupBy("capital").agg(*aggs)


def capital_profile(kept: DataFrame, capitals: DataFrame, digits: int = MEAN_DIGITS,
                    radius: float = CAPITAL_RADIUS) -> DataFrame:
    """Matched readings and every pollutant's rounded exact mean per capital."""
    matched = capital_matches(kept.select("Lat", "Lon", *POLLUTANTS), capitals, radius)
    return matched.groupBy("capital").agg(
        F.count(F.lit(1)).alias("matches"),
        *[exact_mean(p, digits).alias(p) for p in POLLUTANTS],
    )


# ---------------------------------------------------------------- cells

def with_cell(df: DataFrame, digits: int = CELL_DIGITS) -> DataFrame:
    """Add ``lat_int`` and ``lon_int``: coordinates rounded half away from zero."""
    return df.withColumn("lat_int", round_half_away("Lat", digits)).withColumn(
        "lon_int", round_half_away("Lon", digits)
    )


def cell_means(kept: DataFrame, measures: Sequence[str] = ("PM10",), digits: int = MEAN_DIGITS,
               cell_digits: int = CELL_DIGITS, with_readings: bool = False,
               prefix: str = "") -> DataFrame:
    """Rounded exact means per map cell (NULL coordinates form their own cells)."""
    cells = with_cell(kept.select("Lat", "Lon", *measures), cell_digits)
    aggs: list[Column] = []
    if with_readings:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    aggs += [exact_mean(m, digits).alias(prefix + m) for m in measures]
    return cells.groupBy("lat_int", "lon_int").agg(*aggs)


# ---------------------------------------------------------------- correlations

def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]] = CORRELATION_PAIRS,
                 nulls: str = "zero", group_cols: Sequence[str] = (),
                 with_count: str | None = None) -> DataFrame:
    """Pearson coefficients for many column pairs in one aggregation.

    ``nulls='zero'`` counts a NULL as 0 (every row used); ``nulls='pairwise'``
    uses only rows where both values are present. The result is in long form
    (``weatherFactor``, ``pollutionFactor``, ``pearson``), one row per pair
    and group; ``pearson`` is NULL with fewer than two rows or a constant
    column. ``with_count`` names a column holding the rows used.

    Each row is unpivoted into one ``(pair, x, y)`` entry per pair inside the
    scan's code-generated pipeline and summed by a map-side partial
    aggregate, so a task ships one row per pair and group, whatever the data
    size. The centred sums merge with Spark's numerically stable co-moment
    updates.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError(f"nulls must be 'zero' or 'pairwise', not {nulls!r}")

    def value(c: str) -> str:
        v = f"CAST(`{c}` AS DOUBLE)"
        return f"coalesce({v}, 0D)" if nulls == "zero" else v

    # Built as one SQL expression: a single call to the JVM however many pairs.
    entries = F.expr("inline(array({}))".format(", ".join(
        f"named_struct('weatherFactor', '{w}', 'pollutionFactor', '{p}', 'x', {value(w)}, 'y', {value(p)})"
        for w, p in pairs
    )))
    long = df.select(*group_cols, entries)
    keys = [*group_cols, "weatherFactor", "pollutionFactor"]
    stats = long.groupBy(*keys).agg(
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_count("y", "x").alias("n"),
    )
    pearson = F.when(F.col("n") >= 2, safe_pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))).cast("double")
    out = [*keys]
    if with_count:
        out.append(F.col("n").alias(with_count))
    out.append(pearson.alias("pearson"))
    result = stats.select(*out)
    if not group_cols:
        # An empty input still yields one row per pair, with NULL coefficients.
        names = df.sparkSession.range(1).select(F.expr("inline(array({}))".format(", ".join(
            f"named_struct('weatherFactor', '{w}', 'pollutionFactor', '{p}')" for w, p in pairs
        ))))
        filled = names.join(result, ["weatherFactor", "pollutionFactor"], "left")
        if with_count:
            filled = filled.withColumn(with_count, F.coalesce(F.col(with_count), F.lit(0)).cast("bigint"))
        result = filled.select("weatherFactor", "pollutionFactor", *([with_count] if with_count else []), "pearson")
    return result


def correlation_grid(corr: DataFrame) -> DataFrame:
    """Place correlations on an integer grid with a bubble size.

    ``x`` and ``y`` are the zero-based positions of the factor names among
    their distinct values in code-point order; ``size = |pearson| * 1000``.
    The distinct names are few (one per factor), so the ranking window is
    small.
    """
    wx = corr.select("weatherFactor").distinct().withColumn(
        "x", (F.dense_rank().over(Window.orderBy("weatherFactor")) - 1).cast("int")
    )
    wy = corr.select("pollutionFactor").distinct().withColumn(
        "y", (F.dense_rank().over(Window.orderBy("pollutionFactor")) - 1).cast("int")
    )
    return (
        corr.join(F.broadcast(wx), "weatherFactor")
        .join(F.broadcast(wy), "pollutionFactor")
        .select("weatherFactor", "pollutionFactor", "pearson", "x", "y",
                (F.abs("pearson") * 1000).alias("size"))
    )
