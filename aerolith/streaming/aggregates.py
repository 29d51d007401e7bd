"""Incremental aggregates fed by the ingest stream, and their final reads.

Each aggregate is summable per micro-batch, so its state is a small table
(countries, hours x keys, time buckets) rather than the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aerolith.functions.text import utf8_text
from aerolith.streaming.ingest import Batch, BatchConsumer, RunningAggregate
from aerolith.streaming.storage import batch_ids, read_batches, write_batch

HOUR_US = 3_600_000_000


def _hour_start(ts: str) -> F.Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_US).cast("bigint") * HOUR_US)


# ---------------------------------------------------------------- country PM10

COUNTRY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("readings", T.LongType()),
    T.StructField("pm10_readings", T.LongType()), T.StructField("pm10_sum", T.DoubleType()),
])


def country_pm10_partial(batch: Batch) -> DataFrame:
    return batch.observations.groupBy("country").agg(
        F.count(F.lit(1)).alias("readings"), F.count("PM10").alias("pm10_readings"),
        F.sum("PM10").alias("pm10_sum"),
    )


def running_country_pm10(path: str) -> RunningAggregate:
    return RunningAggregate(path, ["country"], {"readings": "sum", "pm10_readings": "sum", "pm10_sum": "sum"},
                            country_pm10_partial, COUNTRY_SCHEMA)


def country_pm10_result(state: DataFrame) -> DataFrame:
    return state.select("country", "readings", "pm10_readings",
                        F.try_divide(F.col("pm10_sum"), F.col("pm10_readings").cast("double")).alias("avg_PM10"))


# ---------------------------------------------------------------- hourly counts

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("key", T.StringType()),
    T.StructField("records", T.LongType()), T.StructField("value_bytes", T.LongType()),
])


def hourly_partial(batch: Batch) -> DataFrame:
    return batch.records.groupBy(_hour_start("timestamp").alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def running_hourly_counts(path: str) -> RunningAggregate:
    return RunningAggregate(path, ["window_start", "key"], {"records": "sum", "value_bytes": "sum"},
                            hourly_partial, HOURLY_SCHEMA)


def hourly_result(state: DataFrame) -> DataFrame:
    return state.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "key", "records", "value_bytes")


# ---------------------------------------------------------------- bursts

BUCKET_SCHEMA = T.StructType([
    T.StructField("bucket", T.LongType()), T.StructField("first_us", T.LongType()),
    T.StructField("last_us", T.LongType()), T.StructField("records", T.LongType()),
])
BUCKET_KEY_SCHEMA = T.StructType([
    T.StructField("bucket", T.LongType()), T.StructField("key", T.StringType()), T.StructField("n", T.LongType()),
])


def _bucket(gap_us: int) -> F.Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(gap_us)).cast("bigint")


def bucket_partial(records: DataFrame, gap_us: int) -> DataFrame:
    return records.groupBy(_bucket(gap_us).alias("bucket")).agg(
        F.min(F.unix_micros("timestamp")).alias("first_us"), F.max(F.unix_micros("timestamp")).alias("last_us"),
        F.count(F.lit(1)).alias("records"),
    )


def bucket_key_partial(records: DataFrame, gap_us: int) -> DataFrame:
    return records.where(F.col("key").isNotNull()).groupBy(
        _bucket(gap_us).alias("bucket"), utf8_text("key").alias("key")
    ).agg(F.count(F.lit(1)).alias("n"))


def running_buckets(path: str, gap_us: int) -> RunningAggregate:
    return RunningAggregate(path, ["bucket"], {"first_us": "min", "last_us": "max", "records": "sum"},
                            lambda batch: bucket_partial(batch.records, gap_us), BUCKET_SCHEMA)


def running_bucket_keys(path: str, gap_us: int) -> RunningAggregate:
    return RunningAggregate(path, ["bucket", "key"], {"n": "sum"},
                            lambda batch: bucket_key_partial(batch.records, gap_us), BUCKET_KEY_SCHEMA)


def bursts_from_buckets(buckets: DataFrame, bucket_keys: DataFrame, gap_us: int) -> DataFrame:
    """Bursts of records separated by gaps longer than ``gap_us``.

    Time is cut into buckets one gap wide. Two records in one bucket are less
    than a gap apart, so a burst can only start at a bucket's first record,
    and does so when the previous bucket is empty or ended more than a gap
    earlier. The bucket table grows with the time span covered, not with the
    number of records; the running maximum of burst starts is a window over
    it.
    """
    prev = buckets.select((F.col("bucket") + 1).alias("bucket"), F.col("last_us").alias("prev_last"))
    marked = buckets.join(prev, "bucket", "left").withColumn(
        "start_bucket",
        F.when(F.col("prev_last").isNull() | (F.col("first_us") - F.col("prev_last") > gap_us), F.col("bucket")),
    )
    ordered = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = marked.withColumn("burst", F.max("start_bucket").over(ordered)).select(
        "bucket", "burst", "first_us", "last_us", "records"
    )
    spans = owned.groupBy("burst").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.sum("records").cast("bigint").alias("records"),
    )
    keys = bucket_keys.join(owned.select("bucket", "burst"), "bucket").groupBy("burst").agg(
        F.count_distinct("key").alias("keys")
    )
    return spans.join(keys, "burst", "left").select(
        F.timestamp_micros("first_us").alias("burst_start"),
        F.timestamp_micros("last_us").alias("burst_end"),
        "records",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )


def message_bursts(records: DataFrame, gap_seconds: float = 120.0) -> DataFrame:
    """Bursts over a batch of distinct records (same rule as the stream)."""
    gap_us = int(round(gap_seconds * 1_000_000))
    return bursts_from_buckets(bucket_partial(records, gap_us), bucket_key_partial(records, gap_us), gap_us)


BURST_SCHEMA = T.StructType([
    T.StructField("burst_start", T.TimestampType()), T.StructField("burst_end", T.TimestampType()),
    T.StructField("records", T.LongType()), T.StructField("keys", T.LongType()),
])


class ClosedBursts(BatchConsumer):
    """Emits, after every micro-batch, the bursts that are over.

    A burst is over once the latest record time is more than a gap past its
    end. Runs after the bucket aggregates of the same batch and writes the
    closed bursts known so far as that batch's version.
    """

    def __init__(self, path: str, buckets: RunningAggregate, bucket_keys: RunningAggregate, gap_us: int):
        self.path = path
        self.buckets = buckets
        self.bucket_keys = bucket_keys
        self.gap_us = gap_us

    def consume(self, batch: Batch, batch_id: int) -> None:
        spark = batch.records.sparkSession
        buckets = read_batches(spark, self.buckets.path, [batch_id], BUCKET_SCHEMA)
        keys = read_batches(spark, self.bucket_keys.path, [batch_id], BUCKET_KEY_SCHEMA)
        bursts = bursts_from_buckets(buckets, keys, self.gap_us)
        latest = buckets.select(F.max("last_us")).scalar()
        closed = bursts.where(F.unix_micros("burst_end") + self.gap_us < latest)
        write_batch(closed, self.path, batch_id)

    def read(self, spark) -> DataFrame:
        ids = batch_ids(spark, self.path)
        return read_batches(spark, self.path, ids[-1:], BURST_SCHEMA)
