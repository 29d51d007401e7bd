"""A grid sweep: plan the points, ask the service, publish keyed messages, sum up."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators import acquire, sweeps
from aerolith.sinks.messages import publish_messages
from aerolith.sources.tables import read_table
from aerolith.workspace import job_dir


class SweepResult(NamedTuple):
    points: DataFrame   # every planned point with its message, if it has one
    summary: DataFrame  # a row for each sweep


def run_sweeps(schedule: DataFrame, service: acquire.Service, path: str, publish_format: str = "kafka", topic: str | None = None,
               options: dict[str, str] | None = None) -> SweepResult:
    """Run the scheduled sweeps from end to end.

    What the service answers is stored under ``path`` before anything is
    published, so that publishing again asks nothing again. Messages go to the
    Kafka ``topic``, or as files to ``path``/messages with another format.
    """
    spark = schedule.sparkSession
    acquire.point_messages(service.replies(sweeps.grid_points(schedule))).write.mode("overwrite").parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    publish_messages(points.where("sent"), publish_format, topic=topic, path=f"{path}/messages", options=options)
    acquire.acquisition_summary(points).write.mode("overwrite").parquet(f"{path}/summary")
    return SweepResult(points.select(*acquire.POINT, "sent", "key", "value"), spark.read.parquet(f"{path}/summary"))


def sweep_acquisition(spark: SparkSession, data_dir: str, service: acquire.Service | None = None) -> DataFrame:
    """Every planned point of the scheduled sweeps, with the message that was published for it.

    Without a ``service``, recorded requests answer.
    """
    service = service or acquire.RecordedService(read_table(spark, data_dir, "api_responses"))
    return run_sweeps(read_table(spark, data_dir, "sweep_schedule"), service, job_dir(spark, "sweeps", fresh=True), "parquet").points
