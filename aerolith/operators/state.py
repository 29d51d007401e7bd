"""Current-state table: the newest reading of every sampled location.

The state is an aggregate that merges associatively: per location it keeps
the row with the largest ordering tuple ``(pollution_dt, timestamp, PM10,
NO2, country)`` (a NULL ranks below any value) and a reading count. Merging
a batch into the state therefore gives the same table whatever the order or
split of the batches, and a late, older reading never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("Lat", "Lon")
STATE_COLUMNS = ("Lat", "Lon", "country", "pollution_dt", "timestamp", "PM10", "NO2", "readings")


def _newest(df: DataFrame, count_col: str | None) -> DataFrame:
    best = F.max(F.struct("pollution_dt", "timestamp", "PM10", "NO2", "country")).alias("_best")
    count = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    g = df.groupBy(*KEY).agg(best, count.cast("bigint").alias("readings"))
    return g.select(
        *KEY,
        F.col("_best.country").alias("country"),
        F.col("_best.pollution_dt").alias("pollution_dt"),
        F.col("_best.timestamp").alias("timestamp"),
        F.col("_best.PM10").alias("PM10"),
        F.col("_best.NO2").alias("NO2"),
        "readings",
    )


def latest_per_location(obs: DataFrame) -> DataFrame:
    """Newest reading and reading count per exact (Lat, Lon)."""
    rows = obs.where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull() & F.col("pollution_dt").isNotNull())
    return _newest(rows.select(*KEY, "country", "pollution_dt", "timestamp", "PM10", "NO2"), None)


def merge_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new observation rows into a current-state table."""
    incoming = latest_per_location(batch)
    return _newest(state.select(*STATE_COLUMNS).unionByName(incoming), "readings")
