"""Shards that each hold the mixture of the whole corpus.

Rows are shuffled by a seed within their source. A row's fractional rank is its
place there over the size of the source, so sorting by it interleaves all
sources in proportion. The sorted rows are cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.ranks import placed_rows


def interleave(rows: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the row's place in it.

    Shards differ by one row at most, and so do the rows that each has of a
    source, but for rounding at both ends. The seed and the ids decide the
    order; rows that share an id are told apart by their other columns. A null
    source is a source of its own, null ids are ordinary values. Input columns
    named ``shard`` or ``slot`` are replaced. All columns travel with the rows.
    """
    data = rows.drop("shard", "slot")
    hashable = [f.name for f in data.schema if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    shuffled = data.select(F.struct("*").alias("data"), F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col).alias("turn"),
                           F.xxhash64(*hashable).alias("content"))
    in_source = placed_rows(shuffled, ["source"], ["turn", "content"])
    mixed = in_source.select("data", "source", ((F.col("place") + 0.5) / F.col("among")).alias("fraction"))
    placed = placed_rows(mixed, [], ["fraction", "source"]).withColumn("cut", F.expr(f"place * {shards} div among"))
    first = F.expr(f"(cut * among + {shards - 1}) div {shards}")
    return placed.select("data.*", F.col("cut").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str, files: int | None = None) -> None:
    """Write each shard as a folder ``shard=<n>`` of Parquet files, its rows in the order of their slots.

    ``files`` is about the number of files in all; by default Spark chooses it.
    """
    keys = ("shard", "slot")
    dealt = sharded.repartitionByRange(files, *keys) if files else sharded.repartitionByRange(*keys)
    dealt.sortWithinPartitions(*keys).write.partitionBy("shard").parquet(path)
