"""Jobs over raw message records: decoding, backfill ingest and record reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.functions.text import utf8_text
from aerolith.operators import records as ops
from aerolith.operators.fields import field_profile
from aerolith.schemas import ENVELOPE_SCHEMA
from aerolith.sinks.tables import write_table
from aerolith.sources.tables import read_table, table_path
from aerolith.workspace import job_dir, source_tag


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_messages")


def _default_target(spark: SparkSession, data_dir: str, table: str) -> str:
    """A folder for each input, so results of several inputs can be read side by side."""
    return job_dir(spark, "backfill", source_tag(spark, table_path(data_dir, "air_messages")), table)


def decode_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key and value as UTF-8 text with the record time, every row."""
    return ops.decode_records(_records(spark, data_dir))


def backfill_ingest_observations(spark: SparkSession, data_dir: str,
                                 target: str | None = None) -> DataFrame:
    """Load every record into the observation table in one batch.

    The table at ``target`` (default: a folder of this input under the
    shared one) is replaced, so a rerun leaves the same rows. Returns the table
    as written.
    """
    path = target or _default_target(spark, data_dir, "observations")
    observations = ops.records_to_observations(_records(spark, data_dir))
    return write_table(observations, path, mode="overwrite")


def rejected_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Records that give no observation row, with the reason, as a table."""
    path = target or _default_target(spark, data_dir, "rejected_messages")
    return write_table(ops.rejected_records(_records(spark, data_dir)), path, mode="overwrite")


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record positions delivered more than once."""
    return ops.replayed_records(_records(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once at different offsets."""
    return ops.producer_retries(_records(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: parsed messages, late arrivals and worst lateness."""
    return ops.late_messages(_records(spark, data_dir))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and share per topic partition and key."""
    return ops.partition_key_skew(_records(spark, data_dir))


def message_aqi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution items per key and air-quality index."""
    return ops.items_by_key_and_aqi(_records(spark, data_dir))


def message_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported weather condition with record and first-position counts."""
    return ops.weather_condition_counts(_records(spark, data_dir))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON field that messages carry, its types and counts, and what the declared schema makes of it."""
    texts = ops.distinct_records(_records(spark, data_dir)).select(utf8_text("value").alias("value"))
    return field_profile(texts, "value", ENVELOPE_SCHEMA)
