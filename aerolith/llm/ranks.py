"""Places of rows in an order, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.operators.broadcast import bounded_broadcast
from aerolith.workspace import job_dir


def placed_rows(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 within the group, and ``among``, the rows of the group.

    Nulls form a group of their own and come first in the order. Rows are dealt
    to tasks by ranges of both, so a large group spreads over many tasks; only
    the number of its rows in each range is added up. The sorted rows are
    stored, which fixes the ranges. ``rows`` may not have columns named
    ``row``, ``range``, ``place`` or ``among``.
    """
    path = job_dir(rows.sparkSession, "placed", fresh=True)
    keys = [*group, *order]
    # The id holds the task in its upper bits and counts the task's rows below.
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("row", 33))
    counted = stored.groupBy("range", *group).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select(
        F.struct("range", *group).alias("run"), F.sum("n").over(whole).alias("among"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (stored.join(bounded_broadcast(counted), F.struct("range", *group).eqNullSafe(F.col("run")))
            .select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "among"))
