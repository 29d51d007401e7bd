"""Sweep book-keeping jobs over recorded requests and the sweep schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators import sweeps as ops
from aerolith.sinks.messages import publish_messages
from aerolith.sinks.tables import write_table
from aerolith.sources.tables import read_table
from aerolith.workspace import job_dir


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_schedule")


def sweep_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid point each scheduled sweep must fetch."""
    return ops.grid_points(_schedule(spark, data_dir))


def assemble_sweep_messages(spark: SparkSession, data_dir: str, fmt: str = "parquet", topic: str | None = None,
                            path: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Publish one keyed message per point with successful pollution and weather replies.

    The messages go to the Kafka ``topic`` (``fmt='kafka'``) or to files under
    ``path``, by default a folder of this run. They are stored before they are
    published, so the returned table is what was sent.
    """
    run = job_dir(spark, "sweep-messages", fresh=True)
    messages = write_table(ops.assemble_messages(_responses(spark, data_dir)), f"{run}/assembled")
    publish_messages(messages, fmt, topic=topic, path=path or f"{run}/published", options=options)
    return messages


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, failures, start, end and duration of every scheduled sweep."""
    return ops.sweep_summary(_responses(spark, data_dir), _schedule(spark, data_dir))


def latest_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently finished sweeps, oldest first."""
    return ops.latest_sweeps(sweep_summary(spark, data_dir))


def sweep_failed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points without a message, with the failing reply and its error."""
    return ops.failed_points(_responses(spark, data_dir))


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes per sweep and endpoint."""
    return ops.endpoint_error_rates(_responses(spark, data_dir))


def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per endpoint."""
    return ops.latency_percentiles(_responses(spark, data_dir))


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place name and country per point from reverse-geocode replies."""
    return ops.geocoded_places(_responses(spark, data_dir))


def message_country_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message key of each successful weather reply."""
    return ops.weather_country_keys(_responses(spark, data_dir))


def sweep_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, requested and message points per sweep."""
    return ops.sweep_coverage(_responses(spark, data_dir), _schedule(spark, data_dir))


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points requested more than once per endpoint within a sweep."""
    return ops.repeated_requests(_responses(spark, data_dir))
