"""Streaming ingest: equality with batch, restarts, replays and aggregates."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolith.operators.records import records_to_observations
from aerolith.plans import streams
from aerolith.schemas import RECORD_SCHEMA
from aerolith.sources.tables import read_table
from aerolith.streaming.aggregates import message_bursts
from tests.compare import assert_same_rows

JOBS = [
    "stream_ingest_observations",
    "stream_running_country_pm10",
    "stream_hourly_message_counts",
    "stream_message_bursts",
    "closed_message_bursts",
]


def test_batch_bursts_equal_stream(spark, sf_small):
    recs = read_table(spark, sf_small, "air_messages").dropDuplicates(["topic", "partition", "offset"])
    batch = message_bursts(recs)
    stream = streams.stream_message_bursts(spark, sf_small)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def _envelope(i: int) -> bytes:
    # A made-up reading for the test.
    return json.dumps({
        "pollution": {"coord": {"lon": 20.0 + i, "lat": 50.0}, "list": [{"components": {"pm10": float(i)}, "dt": 1}]},
        "weather": {"name": f"place {i}", "sys": {"country": "PL"}},
    }).encode()


def _write(spark, folder, offsets):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"PL", _envelope(o), "t", 0, o, ts + dt.timedelta(seconds=o), 0) for o in offsets]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_resumes_without_loss_or_doubling(spark, tmp_path):
    source = str(tmp_path / "records")
    root = str(tmp_path / "ingest")
    _write(spark, source, range(5))
    tables = streams.run_ingest(spark, source, root=root)
    assert tables.observations.read(spark).count() == 5
    tables = streams.run_ingest(spark, source, root=root)
    assert tables.observations.read(spark).count() == 5
    # New records plus a replay of offsets 3 and 4 delivered again.
    _write(spark, source, [3, 4, 5, 6, 7, 8, 9])
    tables = streams.run_ingest(spark, source, root=root)
    obs = tables.observations.read(spark)
    assert obs.count() == 10
    assert sorted(r.Lon for r in obs.collect()) == [20.0 + i for i in range(10)]
    state = {r.country: r for r in streams.agg.country_pm10_result(tables.country_pm10.read(spark)).collect()}
    assert state["PL"].readings == 10 and state["PL"].avg_PM10 == pytest.approx(4.5)


def test_stream_equals_batch(spark, odd_dir):
    streamed = streams.stream_ingest_observations(spark, odd_dir).toPandas()
    batch = records_to_observations(read_table(spark, odd_dir, "air_messages")).toPandas()
    assert_same_rows(streamed, batch)


def test_closed_bursts(spark):
    # Made-up record times: two bursts, the second still open.
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"A", b"{}", "t", 0, i, ts + dt.timedelta(seconds=s), 0) for i, s in enumerate([0, 60, 180, 500, 560])]
    recs = spark.createDataFrame(rows, RECORD_SCHEMA)
    bursts = message_bursts(recs)
    got = sorted((r.records, r.keys) for r in bursts.collect())
    # 60 -> 180 is exactly the gap, so the first three records form one burst.
    assert got == [(2, 1), (3, 1)]
    closed = streams.closed_bursts(bursts)
    assert closed.count() == 1
    assert closed.where(F.col("records") == 3).count() == 1


def test_merge_intervals(spark):
    from aerolith.streaming.ingest import merge_intervals

    rows = [("t", 0, 0, 4), ("t", 0, 5, 9), ("t", 0, 12, 12), ("t", 0, 3, 6), ("t", 1, 0, 0), ("t", 1, 2, 2)]
    got = sorted(tuple(r) for r in merge_intervals(
        spark.createDataFrame(rows, "topic string, partition int, lo long, hi long")).collect())
    assert got == [("t", 0, 0, 9), ("t", 0, 12, 12), ("t", 1, 0, 0), ("t", 1, 2, 2)]


def test_out_of_order_gaps_are_not_swallowed(spark, tmp_path):
    source = str(tmp_path / "records")
    root = str(tmp_path / "ingest")
    _write(spark, source, [0, 1, 5, 6])
    streams.run_ingest(spark, source, root=root)
    # Offsets 2-4 arrive later; 5 and 6 are replays.
    _write(spark, source, [2, 3, 4, 5, 6])
    tables = streams.run_ingest(spark, source, root=root)
    assert sorted(r.Lon for r in tables.observations.read(spark).collect()) == [20.0 + i for i in range(7)]


def test_stream_emits_closed_bursts(spark, tmp_path):
    source = str(tmp_path / "records")
    root = str(tmp_path / "ingest")
    _write(spark, source, [0, 1, 2])
    tables = streams.run_ingest(spark, source, root=root)
    assert tables.closed_bursts.read(spark).count() == 0
    # Made-up records 400 s later: the first burst is now over.
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=400)
    rows = [(b"PL", _envelope(o), "t", 0, o, ts, 0) for o in (3, 4)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    tables = streams.run_ingest(spark, source, root=root)
    closed = tables.closed_bursts.read(spark).collect()
    assert [(r.records, r.keys) for r in closed] == [(3, 1)]


def test_runs_across_block_edges(spark, monkeypatch):
    from aerolith.streaming import ingest

    monkeypatch.setattr(ingest, "OFFSET_BLOCK", 4)
    rows = [("t", 0, o) for o in [0, 1, 2, 3, 4, 5, 9, 10, 11, 12]]
    recs = spark.createDataFrame(rows, "topic string, partition int, offset long")
    captured = {}
    monkeypatch.setattr(ingest, "write_batch", lambda df, path, batch_id: captured.setdefault("df", df))
    ledger = ingest.RecordLedger("/nowhere")
    monkeypatch.setattr(ledger, "_previous", lambda spark, batch_id: None)
    ledger.record(recs, 0)
    got = sorted((r.lo, r.hi) for r in captured["df"].collect())
    assert got == [(0, 5), (9, 12)]


def test_bounded_batches_land_every_record_once(spark, tmp_path):
    source = str(tmp_path / "records")
    root = str(tmp_path / "ingest")
    for chunk in ([0, 1, 2], [2, 3], [4, 5, 0]):
        _write(spark, source, chunk)
    tables = streams.run_ingest(spark, source, root=root, max_files_per_trigger=1)
    assert sorted(r.Lon for r in tables.observations.read(spark).collect()) == [20.0 + i for i in range(6)]


def test_compaction_keeps_every_row_once(spark, tmp_path):
    from aerolith.schemas import OBSERVATION_SCHEMA
    from aerolith.streaming.storage import compact

    source = str(tmp_path / "records")
    root = str(tmp_path / "ingest")
    for chunk in ([0, 1], [2, 3]):
        _write(spark, source, chunk)
    tables = streams.run_ingest(spark, source, root=root, max_files_per_trigger=1)
    assert compact(spark, tables.observations.path, OBSERVATION_SCHEMA) == 1
    _write(spark, source, [4, 1])
    tables = streams.run_ingest(spark, source, root=root, max_files_per_trigger=1)
    assert sorted(r.Lon for r in tables.observations.read(spark).collect()) == [20.0 + i for i in range(5)]
    assert compact(spark, tables.observations.path, OBSERVATION_SCHEMA) == 2
    assert sorted(r.Lon for r in tables.observations.read(spark).collect()) == [20.0 + i for i in range(5)]


def test_old_and_replaced_files_are_read(spark, sf_tiny, tmp_path):
    import os
    import shutil
    import time

    from aerolith.plans.streams import run_ingest

    def rows(path):
        return run_ingest(spark, str(path)).observations.read(spark).count()

    source = f"{sf_tiny}/air_messages.parquet"
    folder = tmp_path / "messages"
    folder.mkdir()
    for name, days in (("a", 0), ("b", 30)):
        spark.read.parquet(source).where(f"offset % 2 = {int(name == 'b')}").toPandas().to_parquet(
            folder / f"{name}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(folder / f"{name}.parquet", (time.time() - days * 86_400,) * 2)
    one = tmp_path / "one.parquet"
    shutil.copy(folder / "a.parquet", one)
    half = rows(one)
    shutil.copy(source, one)
    assert 0 < half < rows(one)
    assert rows(folder) == rows(one)


def test_a_batch_is_kept_without_its_texts(spark, tmp_path):
    import random

    from aerolith.streaming.ingest import BatchConsumer, start_ingest

    # Made-up readings with a long member that no column holds.
    rng = random.Random(3)
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    values = [_envelope(i)[:-1] + b', "more": "' + rng.randbytes(2000).hex().encode() + b'"}' for i in range(200)]
    source = str(tmp_path / "records")
    spark.createDataFrame([(b"PL", v, "t", 0, i, ts, 0) for i, v in enumerate(values)], RECORD_SCHEMA).write.parquet(source)
    store = spark.sparkContext._jsc.sc()
    earlier = {r.id() for r in store.getRDDStorageInfo()}
    tables = streams.IngestTables(str(tmp_path / "ingest"))
    kept = []

    class Look(BatchConsumer):
        def consume(self, batch, batch_id):
            kept.append(sum(r.memSize() + r.diskSize() for r in store.getRDDStorageInfo() if r.id() not in earlier))

    start_ingest(streams.read_record_stream(spark, "parquet", source), tables.root, [*tables.consumers(), Look()],
                 available_now=True).awaitTermination()
    assert tables.observations.read(spark).count() == 200
    assert len(kept) == 1 and 0 < kept[0] < sum(map(len, values)) / 4


def test_records_count_once_whatever_their_items(spark, tmp_path):
    # Made-up records: three items, none, no JSON, no key.
    many = json.dumps({"pollution": {"list": [{"dt": i} for i in range(3)]}}).encode()
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    values = [(b"PL", many), (b"DE", b'{"pollution": {"list": []}}'), (b"DE", b"cut {"), (None, None)]
    rows = [(k, v, "t", 0, i, ts + dt.timedelta(seconds=i), 0) for i, (k, v) in enumerate(values)]
    source = str(tmp_path / "records")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(source)
    tables = streams.run_ingest(spark, source, root=str(tmp_path / "ingest"))
    bursts = streams.agg.bursts_from_buckets(tables.buckets.read(spark), tables.bucket_keys.read(spark), tables.gap_us)
    assert [(r.records, r.keys) for r in bursts.collect()] == [(4, 2)]
    hourly = {r.key: (r.records, r.value_bytes) for r in tables.hourly.read(spark).collect()}
    assert hourly == {"PL": (1, len(many)), "DE": (2, 32), None: (1, 0)}
    assert tables.observations.read(spark).count() == 3
    assert sorted((r.offset, r.value, r.reason) for r in tables.quarantine.read(spark).where("value is not null").collect()) == [
        (1, '{"pollution": {"list": []}}', "no_items"), (2, "cut {", "not_json")]
