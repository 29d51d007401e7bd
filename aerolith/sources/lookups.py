"""Lookup files: country codes and capital coordinates as CSV.

Both are read with a header row, comma separator and double-quote quoting,
without type inference: every column arrives as text, as the files are
published, and an empty text is NULL. Capital coordinates are turned into
numbers by the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                "inferSchema": "false", "multiLine": "false"}


def _read_texts(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    texts = spark.read.options(**_CSV_OPTIONS).csv(path)
    return texts.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns))


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Country lookup: ``Code`` (two-letter code) and ``Country`` (name)."""
    return _read_texts(spark, path, "Code", "Country")


def read_capital_csv(spark: SparkSession, path: str) -> DataFrame:
    """Capital lookup: ``capital``, ``capital_lat`` and ``capital_lng`` as text."""
    return _read_texts(spark, path, "capital", "capital_lat", "capital_lng")
