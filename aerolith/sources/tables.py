"""Stored tables: one Parquet data set per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Columns are pruned and filters pushed into the scan by Spark when the
    callers select and filter, so no column list is needed here.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_result_table(spark: SparkSession, location: str, table: str,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read back a published result table in full.

    ``fmt='jdbc'`` reads ``table`` from the database named by ``location``
    (a JDBC URL); otherwise ``location`` is a folder holding one data set per
    table.
    """
    if fmt == "jdbc":
        return spark.read.jdbc(location, table, properties=dict(options or {}))
    return spark.read.format(fmt).options(**(options or {})).load(f"{location.rstrip('/')}/{table}")
