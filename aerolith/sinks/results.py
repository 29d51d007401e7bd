"""Publishing the four analysis results as tables.

All four results are computed from one snapshot of the inputs and cached
before any published table is touched; then each table is replaced in turn.
Parquet tables are replaced with ``mode('overwrite')``; database tables
with a truncating overwrite, which keeps their definition (columns, types,
grants) and creates them when missing. A failing write raises; nothing is
appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_tables(spark: SparkSession, results: dict[str, DataFrame], location: str,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Compute every result, then replace each published table with it.

    ``fmt='jdbc'``: ``location`` is the JDBC URL and ``options`` carries the
    connection properties (user, password, driver). Otherwise ``location`` is
    a folder holding one data set per table. Returns ``table_name, rows`` as
    read back from the published tables.
    """
    # Results are small (top-k lists, 37 pairs, map cells). All of them are
    # computed and cached before the first table is replaced; a lost cached
    # block is recomputed from the same input file listing.
    staged = {name: df.cache() for name, df in results.items()}
    for df in staged.values():
        df.count()

    counts = []
    for name, df in staged.items():
        if fmt == "jdbc":
            (df.write.mode("overwrite").option("truncate", "true").options(**(options or {}))
             .jdbc(location, name))
            back = spark.read.options(**(options or {})).jdbc(location, name)
        else:
            target = f"{location.rstrip('/')}/{name}"
            df.write.mode("overwrite").format(fmt).options(**(options or {})).save(target)
            back = spark.read.format(fmt).load(target)
        counts.append(back.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    for df in staged.values():
        df.unpersist()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
