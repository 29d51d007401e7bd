"""Size-checked broadcast of small tables.

A lookup, or an aggregate with a row per country, is broadcast only after
counting it: past the bound the join is left to the planner, which shuffles
both sides on the join key. For an aggregate the count costs a pass over its
grouping column, far less than a shuffle of all rows. Aggregates that grow with
the data carry no hint; adaptive execution broadcasts them only after measuring
their shuffle output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may hold and still be shipped to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``lookup`` with a broadcast hint if it holds at most ``max_rows``.

    The count reads at most ``max_rows + 1`` rows of the lookup.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
