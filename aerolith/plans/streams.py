"""Streaming jobs: one ingest stream feeding the observation table and
incremental aggregates, run to completion over the stored records.

The stream keeps its checkpoint and tables under the shared folder, in a
sub-folder named after the source, so running a job again resumes the same
stream: records already processed are not read again. A source file that was
replaced is another source and is read from its start.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.messages import read_record_stream
from aerolith.sources.tables import table_path
from aerolith.streaming import aggregates as agg
from aerolith.streaming.ingest import ObservationTable, QuarantineTable, start_ingest
from aerolith.workspace import job_dir, source_tag

BURST_GAP_SECONDS = 120.0


@dataclass
class IngestTables:
    """The tables one ingest stream maintains under ``root``."""

    root: str
    gap_us: int = int(BURST_GAP_SECONDS * 1_000_000)

    def __post_init__(self):
        self.observations = ObservationTable(f"{self.root}/observations")
        self.quarantine = QuarantineTable(f"{self.root}/quarantine")
        self.country_pm10 = agg.running_country_pm10(f"{self.root}/country_pm10")
        self.hourly = agg.running_hourly_counts(f"{self.root}/hourly_counts")
        self.buckets = agg.running_buckets(f"{self.root}/burst_buckets", self.gap_us)
        self.bucket_keys = agg.running_bucket_keys(f"{self.root}/burst_bucket_keys", self.gap_us)
        self.closed_bursts = agg.ClosedBursts(f"{self.root}/closed_bursts", self.buckets, self.bucket_keys,
                                              self.gap_us)

    def consumers(self):
        return [self.observations, self.quarantine, self.country_pm10, self.hourly, self.buckets,
                self.bucket_keys, self.closed_bursts]


def ingest_root(spark: SparkSession, source: str) -> str:
    return job_dir(spark, "stream-ingest-v2", source_tag(spark, source))


def run_ingest(spark: SparkSession, source_path: str, root: str | None = None,
               trigger_seconds: float = 1.0, available_now: bool = True,
               max_files_per_trigger: int | None = None) -> IngestTables:
    """Run the ingest stream over ``source_path``; by default until caught up.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in batches of known size.
    """
    tables = IngestTables(root or ingest_root(spark, source_path))
    # One query per checkpoint may run at a time: callers in other threads
    # wait for the running catch-up instead of failing to start a second one.
    with _root_lock(tables.root):
        stream = read_record_stream(spark, "parquet", source_path, max_files_per_trigger=max_files_per_trigger)
        query = start_ingest(stream, tables.root, tables.consumers(), trigger_seconds, available_now)
        if available_now:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    return tables


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _root_lock(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


def _run(spark: SparkSession, data_dir: str) -> IngestTables:
    return run_ingest(spark, table_path(data_dir, "air_messages"))


def stream_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table as the ingest stream leaves it after every record."""
    return _run(spark, data_dir).observations.read(spark)


def stream_running_country_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running readings and mean PM10 per country key, after every record."""
    tables = _run(spark, data_dir)
    return agg.country_pm10_result(tables.country_pm10.read(spark))


def stream_hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per key in hourly windows of record time."""
    tables = _run(spark, data_dir)
    return agg.hourly_result(tables.hourly.read(spark))


def stream_message_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of records separated by more than two quiet minutes."""
    tables = _run(spark, data_dir)
    return agg.bursts_from_buckets(tables.buckets.read(spark), tables.bucket_keys.read(spark), tables.gap_us)


def closed_bursts(bursts: DataFrame, latest: F.Column | None = None,
                  gap_seconds: float = BURST_GAP_SECONDS) -> DataFrame:
    """Bursts that are over: no record for more than the gap after their end."""
    last = latest if latest is not None else bursts.select(F.max("burst_end")).scalar()
    return bursts.where(F.unix_micros("burst_end") + int(gap_seconds * 1_000_000) < F.unix_micros(last))


def closed_message_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts the stream has emitted as over: followed by more than two quiet minutes."""
    return _run(spark, data_dir).closed_bursts.read(spark)
