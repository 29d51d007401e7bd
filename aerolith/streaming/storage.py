"""Batch-versioned folders on the shared file system.

Streaming sinks write each micro-batch under ``<path>/batch_id=<n>`` with
``mode('overwrite')``: a batch that Spark replays after a failure replaces
its own earlier attempt instead of adding rows, which makes the sinks
exactly-once together with the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Committed batch ids under ``path`` (folders ``batch_id=<n>`` with a _SUCCESS marker)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, ids: list[int], schema) -> DataFrame:
    """Rows of the given batches (no rows when ``ids`` is empty)."""
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch_id={i}" for i in ids])


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids covered by committed compacted snapshots under ``path``."""
    fs, root = _fs(spark, f"{path}/_compacted")
    if not fs.exists(root):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of every committed batch under ``path``.

    Reads the latest compacted snapshot, if any, plus the batches after it.
    """
    snaps = _snapshots(spark, path)
    upto = snaps[-1] if snaps else -1
    later = read_batches(spark, path, [i for i in batch_ids(spark, path) if i > upto], schema)
    if upto < 0:
        return later
    return spark.read.schema(schema).parquet(f"{path}/_compacted/upto={upto}").unionByName(later)


def compact(spark: SparkSession, path: str, schema, files: int | None = None) -> int | None:
    """Write every committed batch so far as one snapshot; returns its last batch id.

    Readers switch to the snapshot plus later batches, so the many small
    per-batch folders of a long-running stream are no longer listed or
    read. The batch folders themselves are left in place. ``files`` sets the
    number of output files (default: Spark's choice).
    """
    ids = batch_ids(spark, path)
    if not ids:
        return None
    upto = ids[-1]
    snaps = _snapshots(spark, path)
    if snaps and snaps[-1] == upto:
        return upto
    covered = read_batches(spark, path, [i for i in ids if i > (snaps[-1] if snaps else -1)], schema)
    base = spark.read.schema(schema).parquet(f"{path}/_compacted/upto={snaps[-1]}") if snaps else None
    data = covered if base is None else base.unionByName(covered)
    if files:
        data = data.repartition(files)
    data.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")
    return upto
