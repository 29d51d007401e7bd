"""Streaming ingest of message records with exactly-once batch sinks.

``RecordIngest`` is a ``foreachBatch`` function. For every micro-batch it

1. drops records already landed by an earlier batch: the ledger keeps the
   landed offsets of every topic partition as runs of consecutive offsets,
   and a record inside a run is a replay;
2. parses the others and keeps one record per position (topic, partition,
   offset);
3. hands the new records to its consumers (observation table, quarantine,
   incremental aggregates), each writing ``<path>/batch_id=<n>``;
4. writes the ledger last.

A batch that Spark re-runs after a failure rewrites the same folders, and the
query checkpoint makes a restart resume after the last committed batch, so
rows are neither lost nor doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from aerolith.operators.records import record_items
from aerolith.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, RECORD_KEY
from aerolith.streaming.storage import batch_ids, read_all, read_batches, write_batch

# Offsets per block when finding runs of consecutive landed offsets.
OFFSET_BLOCK = 1 << 20

INTERVAL_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
])


class Batch:
    """The new records of one micro-batch, parsed once and kept for all consumers.

    Only the columns that consumers need are kept, not the message texts, so a
    large batch takes a fraction of its own size in memory.
    """

    def __init__(self, records: DataFrame):
        self._items = record_items(records).persist(StorageLevel.MEMORY_AND_DISK)

    @property
    def records(self) -> DataFrame:
        """Position, ``timestamp``, decoded ``key`` and ``value_bytes`` of every record."""
        once = self._items.where(F.coalesce("item_pos", F.lit(0)) == 0)
        return once.select(*RECORD_KEY, "timestamp", F.col("country").alias("key"), "value_bytes")

    @property
    def observations(self) -> DataFrame:
        """One row per pollution item."""
        return self._items.where(F.col("item_pos").isNotNull()).select(*OBSERVATION_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """Records that give no observation row, with the reason."""
        return self._items.where(F.col("reason").isNotNull()).select(
            *RECORD_KEY, F.col("country").alias("key"), "value", "reason")

    def release(self) -> None:
        self._items.unpersist()


class BatchConsumer:
    """Something that turns a batch of new records into a versioned table."""

    def consume(self, batch: Batch, batch_id: int) -> None:
        raise NotImplementedError


class RecordLedger:
    """Offsets landed so far, as maximal runs of consecutive offsets.

    Within a topic partition the landed offsets are kept as intervals
    ``[lo, hi]`` with every offset inside landed, so the summary is exact and
    only as large as the number of gaps. After each batch a new version is
    written: the previous intervals merged with the batch's own runs.
    """

    def __init__(self, root: str):
        self.path = f"{root}/ledger/intervals"

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [i for i in batch_ids(spark, self.path) if i < batch_id]
        return read_batches(spark, self.path, earlier[-1:], INTERVAL_SCHEMA) if earlier else None

    def new_records(self, spark: SparkSession, records: DataFrame, batch_id: int) -> DataFrame:
        landed = self._previous(spark, batch_id)
        if landed is None:
            return records
        inside = (
            (records["topic"] == landed["topic"]) & (records["partition"] == landed["partition"])
            & records["offset"].between(landed["lo"], landed["hi"])
        )
        return records.join(landed, inside, "left_anti")

    def record(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        # Runs are found within blocks of OFFSET_BLOCK offsets, so a hot topic
        # partition is spread over many tasks; runs touching across block
        # edges are joined by merge_intervals.
        keys = records.select("topic", "partition", "offset").withColumn(
            "_blk", F.floor(F.col("offset") / OFFSET_BLOCK)
        )
        by_offset = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
        runs = keys.withColumn("_run", F.col("offset") - F.row_number().over(by_offset)).groupBy(
            "topic", "partition", "_blk", "_run"
        ).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).drop("_blk", "_run")
        previous = self._previous(spark, batch_id)
        if previous is not None:
            runs = previous.unionByName(runs)
        write_batch(merge_intervals(runs), self.path, batch_id)


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent offset intervals per topic partition."""
    ordered = Window.partitionBy("topic", "partition").orderBy("lo", "hi")
    reach = F.max("hi").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn(
        "_new", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("topic", "partition", "_grp").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    ).drop("_grp")


class ObservationTable(BatchConsumer):
    """Appends one observation row per pollution item of each new record."""

    def __init__(self, path: str):
        self.path = path

    def consume(self, batch: Batch, batch_id: int) -> None:
        write_batch(batch.observations, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_all(spark, self.path, OBSERVATION_SCHEMA)


class QuarantineTable(BatchConsumer):
    """Appends the records that give no observation row, with the reason."""

    SCHEMA = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    ])

    def __init__(self, path: str):
        self.path = path

    def consume(self, batch: Batch, batch_id: int) -> None:
        write_batch(batch.rejected, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_all(spark, self.path, self.SCHEMA)


class RunningAggregate(BatchConsumer):
    """A mergeable aggregate kept current across micro-batches.

    ``partial`` maps a :class:`Batch` to rows of ``keys`` plus value columns;
    ``merge`` names how each value column combines ('sum', 'min' or 'max').
    The state after batch n is the previous state merged with the batch's
    partial aggregate, written as its own version.
    """

    _MERGE = {"sum": F.sum, "min": F.min, "max": F.max}

    def __init__(self, path: str, keys: Sequence[str], merge: dict[str, str], partial, schema: T.StructType):
        self.path = path
        self.keys = list(keys)
        self.merge = dict(merge)
        self.partial = partial
        self.schema = schema

    def consume(self, batch: Batch, batch_id: int) -> None:
        spark = batch.records.sparkSession
        earlier = [i for i in batch_ids(spark, self.path) if i < batch_id]
        current = self.partial(batch).select(*self.keys, *self.merge)
        if earlier:
            prev = read_batches(spark, self.path, [earlier[-1]], self.schema)
            current = prev.select(*self.keys, *self.merge).unionByName(current)
        merged = current.groupBy(*self.keys).agg(
            *[self._MERGE[how](c).alias(c) for c, how in self.merge.items()]
        )
        write_batch(merged.select(*self.schema.fieldNames()), self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        ids = batch_ids(spark, self.path)
        return read_batches(spark, self.path, ids[-1:], self.schema)


class RecordIngest:
    """The ``foreachBatch`` function tying the ledger and the consumers together."""

    def __init__(self, root: str, consumers: Sequence[BatchConsumer]):
        self.ledger = RecordLedger(root)
        self.consumers = list(consumers)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = Batch(self.ledger.new_records(spark, batch, batch_id))
        try:
            for consumer in self.consumers:
                consumer.consume(new, batch_id)
            self.ledger.record(new.records, batch_id)
        finally:
            new.release()


def start_ingest(records: DataFrame, root: str, consumers: Sequence[BatchConsumer],
                 trigger_seconds: float = 1.0, available_now: bool = False,
                 query_name: str | None = None) -> StreamingQuery:
    """Start the ingest stream; progress is kept in ``<root>/checkpoint``.

    ``available_now`` processes every record present and stops (backfills,
    tests); otherwise a micro-batch runs every ``trigger_seconds``.
    """
    writer = records.writeStream.foreachBatch(RecordIngest(root, consumers)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
