"""Asking a service for pollution and weather at every grid point.

A service turns points into replies. ``RecordedService`` looks them up in a table
of earlier requests. ``LiveService`` asks over the network, from the executors:
a transport takes ``(endpoint, lat, lon)`` and returns ``(status, body)``. Spark
may run a task again, so each answer is stored in a ledger before the next
question, and whoever comes to the same point later finds it there. Only the
status or the type of an exception is kept, never the address, which may carry
a key.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.config import NO_COUNTRY
from aerolith.functions.text import country_key, has_country_or_none
from aerolith.operators.sweeps import POLLUTION, WEATHER, latest_by_point

Transport = Callable[[str, float, float], tuple[int, str]]

POINT = ("sweep_id", "lat_index", "lon_index", "lat", "lon")
_REQUEST = "requested_at timestamp, finished_at timestamp, status int, body string, error string"


class Service(Protocol):
    def replies(self, points: DataFrame) -> DataFrame:
        """Every point with ``p`` and ``w``, its pollution and weather reply (status, body, ok), and when it was asked."""


@dataclass
class RecordedService:
    """Replies from a table of requests; of several for one point, the latest counts."""

    requests: DataFrame

    def replies(self, points: DataFrame) -> DataFrame:
        known = latest_by_point(self.requests.where(F.col("endpoint").isin(POLLUTION, WEATHER)), with_body=True)
        return points.select(*POINT).join(known, ["sweep_id", "lat", "lon"], "left")


class Ledger:
    """Answers by sweep, point and endpoint, a small file each, in a folder that all executors share."""

    def __init__(self, uri: str):
        self.files, self.root = fs.FileSystem.from_uri(uri)

    def once(self, name: str, ask: Callable[[], dict]) -> dict:
        """The stored answer; if there is none, asks and stores it before it returns."""
        path = f"{self.root}/{name}.json"
        if self.files.get_file_info(path).type == fs.FileType.File:
            with self.files.open_input_stream(path) as stored:
                return json.loads(stored.read())
        answer = ask()
        self.files.create_dir(path.rpartition("/")[0])
        with self.files.open_output_stream(f"{path}.part") as out:
            out.write(json.dumps(answer).encode())
        self.files.move(f"{path}.part", path)  # no half-written answer is ever found
        return answer


def _ask(transport: Transport, endpoint: str, lat: float, lon: float) -> dict:
    asked = time.time_ns() // 1000
    try:
        status, body = transport(endpoint, lat, lon)
        error = None if status == 200 else f"HTTP {status}"
    except Exception as failure:  # a failed point must not end the sweep
        status, body, error = None, None, type(failure).__name__
    return {"requested_at": asked, "finished_at": time.time_ns() // 1000, "status": status, "body": body, "error": error}


@dataclass
class LiveService:
    """Replies over the network. ``ledger`` names the folder of answers; ``pause`` is in seconds between a task's questions."""

    transport: Transport
    ledger: str
    pause: float = 0.0
    tasks: int | None = None  # how many ask at the same time

    def replies(self, points: DataFrame) -> DataFrame:
        transport, ledger, pause = self.transport, self.ledger, self.pause

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            book = Ledger(ledger)
            for batch in batches:
                rows = []
                for point in batch.itertuples(index=False):
                    for endpoint in (POLLUTION, WEATHER):
                        def ask() -> dict:
                            time.sleep(pause)
                            return _ask(transport, endpoint, float(point.lat), float(point.lon))

                        answer = book.once(f"{point.sweep_id}/{point.lat_index}-{point.lon_index}-{endpoint}", ask)
                        rows.append((*point, endpoint, answer["requested_at"], answer["finished_at"], answer["status"], answer["body"], answer["error"]))
                out = pd.DataFrame(rows, columns=[*POINT, "endpoint", "requested_at", "finished_at", "status", "body", "error"])
                out["status"] = out["status"].astype("Int32")
                for column in ("requested_at", "finished_at"):
                    out[column] = pd.to_datetime(out[column], unit="us", utc=True)
                yield out

        dealt = points.select(*POINT).repartition(self.tasks) if self.tasks else points.select(*POINT)
        asked = dealt.mapInPandas(fetch, "sweep_id bigint, lat_index int, lon_index int, lat double, lon double, endpoint string, " + _REQUEST)
        # The position in the grid takes the place of a request number, as a point is asked once.
        known = latest_by_point(asked.withColumn("request_id", F.lit(0)), with_body=True)
        return points.select(*POINT).join(known, ["sweep_id", "lat", "lon"], "left")


def fetch_locations(points: DataFrame, transport: Transport) -> DataFrame:
    """Reverse-geocode reply text (``location_json``) for every grid point."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for sweep_id, lat, lon in zip(pdf["sweep_id"], pdf["lat"], pdf["lon"]):
                answer = _ask(transport, "reverse", float(lat), float(lon))
                out.append((sweep_id, lat, lon, None if answer["error"] else answer["body"], answer["error"]))
            yield pd.DataFrame(out, columns=["sweep_id", "lat", "lon", "location_json", "error"])

    return points.select("sweep_id", "lat", "lon").mapInPandas(
        fetch, "sweep_id bigint, lat double, lon double, location_json string, error string"
    )


def _sendable() -> Column:
    both = F.col("p.ok") & F.col("w.ok") & has_country_or_none(F.col("w.body"))
    return F.coalesce(both, F.lit(False))


def point_messages(replies: DataFrame, no_country: str = NO_COUNTRY) -> DataFrame:
    """Every point, with its message if it has one.

    ``sent`` is true if both replies succeeded and the weather names a country,
    null or none. ``value`` then wraps both replies unchanged as
    ``{"pollution": ..., "weather": ...}``, and ``key`` is the country.
    """
    value = F.concat(F.lit('{"pollution":'), F.col("p.body"), F.lit(',"weather":'), F.col("w.body"), F.lit("}"))
    return replies.withColumn("sent", _sendable()).select(
        *POINT, "sent", F.when(F.col("sent"), country_key(F.col("w.body"), no_country)).alias("key"), F.when(F.col("sent"), value).alias("value"),
        F.col("first_requested_at").alias("asked_at"), F.col("last_finished_at").alias("answered_at"))


def acquisition_summary(messages: DataFrame) -> DataFrame:
    """Messages, failed points, start, end and whole minutes of every sweep."""
    totals = messages.groupBy("sweep_id").agg(
        F.count_if("sent").alias("messages"), F.count_if(~F.col("sent")).alias("failures"),
        F.min("asked_at").alias("started_at"), F.max("answered_at").alias("finished_at"))
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return totals.withColumn("minutes", F.call_function("div", micros, F.lit(60_000_000)).cast("bigint"))
