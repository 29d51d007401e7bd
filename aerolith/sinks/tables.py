"""Table writers.

Tables are Parquet data sets in a folder. Replacing a table writes the new
rows with ``mode('overwrite')``; reading it back gives exactly those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)
