"""Statistical models and per-country statistics over observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.config import WEATHER_FACTORS
from aerolith.operators.broadcast import bounded_broadcast
from aerolith.operators.observations import correlations, with_cell


def weather_regression(kept: DataFrame, target: str = "PM10",
                       factors: Sequence[str] = WEATHER_FACTORS) -> DataFrame:
    """Least-squares fit of ``target`` on ``factors`` with an intercept.

    One aggregation collects the means and the centred co-moment matrix
    (numerically stable merges); the small normal equations are then solved
    in one Python task. Coefficients are NULL when fewer rows than terms
    exist or the solution is not unique.
    """
    cols = [target, *factors]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    rows = kept.where(complete).select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    stats = rows.agg(*aggs)
    terms = ["intercept", *factors]
    k = len(factors)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                n = int(rec["n"])
                coef = [None] * (k + 1)
                if n >= k + 1:
                    cov = np.empty((k, k))
                    xy = np.empty(k)
                    for i, a in enumerate(factors):
                        for j, b in enumerate(factors):
                            key = f"c_{a}__{b}" if cols.index(a) <= cols.index(b) else f"c_{b}__{a}"
                            cov[i, j] = rec[key]
                        xy[i] = rec[f"c_{target}__{a}"]
                    scale = np.sqrt(np.clip(np.diag(cov), 0, None))
                    if np.all(scale > 0):
                        corr = cov / np.outer(scale, scale)
                        if np.linalg.matrix_rank(corr, tol=1e-10) == k:
                            beta = np.linalg.solve(cov, xy)
                            icpt = rec[f"m_{target}"] - float(np.dot(beta, [rec[f"m_{f}"] for f in factors]))
                            coef = [icpt, *[float(b) for b in beta]]
                yield pd.DataFrame({"term": terms, "coefficient": coef, "rows": [n] * (k + 1)})

    return stats.mapInPandas(solve, "term string, coefficient double, rows bigint")


def zscore_anomalies(kept: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their country's mean.

    Country statistics come from one aggregation and are joined back, so a
    large country is never gathered into one window task. They are broadcast
    after a check of their number, which leaves the readings where they are.
    """
    rows = kept.where(F.col("PM10").isNotNull())
    stats = rows.groupBy("country").agg(F.avg("PM10").alias("_m"), F.stddev_pop("PM10").alias("_s")).where(
        F.col("_s") > 0
    )
    joined = rows.join(bounded_broadcast(stats), "country")
    z = (F.col("PM10") - F.col("_m")) / F.col("_s")
    return joined.select("timestamp", "country", "Lat", "Lon", "pollution_dt", "PM10", z.alias("z")).where(
        F.abs(F.col("z")) > threshold
    )


def country_correlations(kept: DataFrame) -> DataFrame:
    """The 37 zero-filled weather/pollutant coefficients per country."""
    return correlations(kept, nulls="zero", group_cols=["country"], with_count="rows").select(
        "country", "weatherFactor", "pollutionFactor", "rows", "pearson"
    )


def impute_pm10(obs: DataFrame) -> DataFrame:
    """Fill NULL PM10 from the 0.1-degree cell mean, else the country mean.

    Only rows with a missing value are joined to the mean tables; complete
    rows pass through untouched. The country means are broadcast after a check
    of their number; the cell means, which grow with the area covered, are
    left to adaptive execution. ``imputed`` marks filled values.
    """
    cols = obs.columns
    cells = with_cell(obs)
    cell_means = cells.groupBy("lat_int", "lon_int").agg(F.avg("PM10").alias("_cell_mean"))
    country_means = obs.groupBy("country").agg(F.avg("PM10").alias("_country_mean"))
    missing = cells.where(F.col("PM10").isNull())
    filled = (
        missing.join(
            cell_means.withColumnRenamed("lat_int", "_li").withColumnRenamed("lon_int", "_lo"),
            F.col("lat_int").eqNullSafe(F.col("_li")) & F.col("lon_int").eqNullSafe(F.col("_lo")), "left",
        )
        .join(bounded_broadcast(country_means.withColumnRenamed("country", "_c")),
              F.col("country").eqNullSafe(F.col("_c")), "left")
        .withColumn("PM10", F.coalesce(F.col("_cell_mean"), F.col("_country_mean")))
        .withColumn("imputed", F.col("PM10").isNotNull())
        .select(*cols, "imputed")
    )
    present = obs.where(F.col("PM10").isNotNull()).withColumn("imputed", F.lit(False))
    return present.unionByName(filled)
