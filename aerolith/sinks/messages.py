"""Publishing keyed messages to a topic, or to files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, fmt: str = "kafka", topic: str | None = None,
                     path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``key``/``value`` messages.

    ``fmt='kafka'`` sends one record per row to ``topic`` with the connector
    ``options`` (``kafka.bootstrap.servers`` and security settings); rows keep
    their key, so one country's messages share a partition. Any other format
    appends the same two columns as files under ``path``.
    """
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        writer = out.write.format("kafka").options(**(options or {}))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
    else:
        out.write.mode("append").format(fmt).options(**(options or {})).save(path)
