"""Message records: batch reads and stream sources.

A record has the columns a Kafka source gives (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
Offline, the same columns are read from Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.schemas import RECORD_SCHEMA

MAX_FILE_AGE = "36500d"


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of stored message records."""
    return spark.read.format(fmt).schema(RECORD_SCHEMA).load(path)


def read_record_stream(spark: SparkSession, source: str = "parquet", path: str | None = None,
                       options: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of message records.

    ``source='kafka'`` reads a topic; pass the connector options
    (``kafka.bootstrap.servers``, ``subscribe``, security settings) in
    ``options``; the first run starts at the earliest offset unless told
    otherwise. Any file format reads new files appearing under ``path`` with
    the record schema.
    """
    opts = dict(options or {})
    if source == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    # By default a file source skips files that are a week older than the newest.
    opts.setdefault("maxFileAge", MAX_FILE_AGE)
    reader = spark.readStream.format(source).schema(RECORD_SCHEMA).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    File sources watch folders or glob patterns; a single data file is
    turned into a one-file glob so it can be replayed as a stream.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
