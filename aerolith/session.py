"""Session settings sized to the input.

The cluster owns its session; these helpers only suggest (or apply) the
settings the jobs are designed for: adaptive execution with partition
coalescing and skew-join splitting, and a shuffle partition count that keeps
each shuffle partition near a target size so tasks fit in executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 512 * 1024 * 1024
SCAN_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored size of the given paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def recommended_conf(total_bytes: int, cores: int, expansion: float = 3.0,
                     target_bytes: int = TARGET_PARTITION_BYTES,
                     max_partitions: int = MAX_SHUFFLE_PARTITIONS) -> dict[str, str]:
    """Settings for reading ``total_bytes`` of Parquet on ``cores`` cores.

    ``expansion`` estimates how much larger the shuffled rows are than the
    compressed files. Shuffle partitions are at least twice the cores and
    enough to keep each near ``target_bytes`` (sorts and hash maps spill past
    memory), capped at ``max_partitions`` to bound shuffle metadata; adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    wanted = math.ceil(total_bytes * expansion / target_bytes)
    shuffle_parts = max(2 * cores, min(max_partitions, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_parts),
        "spark.sql.files.maxPartitionBytes": str(SCAN_PARTITION_BYTES),
    }


def apply_recommended(spark: SparkSession, paths: list[str], cores: int | None = None) -> dict[str, str]:
    """Apply :func:`recommended_conf` for the given input paths; returns the settings."""
    n = cores or spark.sparkContext.defaultParallelism
    conf = recommended_conf(input_bytes(spark, paths), n)
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
