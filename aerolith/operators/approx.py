"""Approximate summaries and sampling with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def pm10_quantiles(kept: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate PM10 quantiles per country from a bounded-size summary.

    ``percentile_approx`` returns observed values with a rank error of at
    most ``n / accuracy``; the summaries merge map-side, so a country holding
    a large share of the rows does not gather its values in one task.
    """
    rows = kept.where(F.col("PM10").isNotNull())
    g = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("PM10", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return g.select("country", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def distinct_locations(obs: DataFrame, rsd: float = 0.01, exact_below: int = 100,
                       margin: float = 2.0) -> DataFrame:
    """Estimated distinct (Lat, Lon) pairs per country.

    HyperLogLog++ (``approx_count_distinct``) gives the estimate with a
    relative standard deviation of ``rsd``. Countries whose estimate is below
    ``exact_below * margin`` are counted exactly in a second, filtered pass,
    so small counts are exact.
    """
    rows = obs.where(F.col("country").isNotNull() & F.col("Lat").isNotNull() & F.col("Lon").isNotNull()).select(
        "country", "Lat", "Lon"
    )
    est = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.xxhash64("Lat", "Lon"), rsd).alias("estimate"),
    )
    small = est.where(F.col("estimate") < exact_below * margin).select("country")
    # The small-country list is only known at run time; adaptive execution
    # broadcasts it once its measured size is below the broadcast threshold.
    exact = (
        rows.join(small, "country", "left_semi")
        .groupBy("country", "Lat", "Lon").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("country").agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, "country", "left").select(
        "country", "readings", F.coalesce("exact", "estimate").cast("bigint").alias("locations_est")
    )


def heavy_names(obs: DataFrame, support: float = 0.002, error: float = 0.001) -> DataFrame:
    """Place names reported in at least ``support`` of the named rows.

    Counts are exact (partial aggregation keeps per-task memory bounded and
    spills), so every name at or above ``support`` is listed with its count
    and names under ``support - error`` are left out.
    """
    name = F.regexp_replace(F.col("location_name"), r"^\s+|\s+$", "")
    named = obs.select(name.alias("name")).where(F.col("name").isNotNull() & (F.col("name") != ""))
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(support - error) * total)


def stratified_sample(kept: DataFrame, fraction: float = 0.01, seed: int = 42,
                      fractions: dict[str, float] | None = None) -> DataFrame:
    """Bernoulli sample of rows within every country.

    Each row is kept independently with probability ``fraction`` (or the
    country's entry in ``fractions``); repeats are separate items. ``kept``
    must come from stored files: the same seed over the same files gives the
    same sample.
    """
    p = F.lit(fraction)
    if fractions:
        mapping = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(mapping[F.col("country")], p)
    cols = kept.columns
    # A number in [0, 1) for each stored row, which does not depend on how the
    # files are split into tasks.
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return kept.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < p).select(*cols)
