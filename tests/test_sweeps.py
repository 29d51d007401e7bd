"""Sweep jobs against their DuckDB statements, plus grid rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolith.operators import sweeps as ops
from aerolith.plans import sweeps

JOBS = [
    "sweep_grid_points",
    "assemble_sweep_messages",
    "sweep_summary",
    "latest_sweeps",
    "sweep_failed_points",
    "endpoint_error_rates",
    "message_country_key",
    "sweep_coverage",
    "repeated_requests",
    "geocode_locations",
]


def test_full_box_grid_sizes(spark):
    # Full-box sweeps at steps 500/700, 1.0 and 1499/700 degrees.
    box = (36.11895420075611, 67.09803998799359, -5.557125374268824, 41.40564145542043)
    rows = [(i, s, *box) for i, s in enumerate([500 / 700, 1.0, 1499 / 700, 0.0, -1.0])]
    sched = spark.createDataFrame(rows, "sweep_id long, step double, south double, north double, west double, east double")
    counts = dict(ops.grid_points(sched).groupBy("sweep_id").count().collect())
    assert counts == {0: 2904, 1: 1457, 2: 330}


def test_latency_percentiles_rank_error(spark, sf_small):
    got = {r.endpoint: r for r in sweeps.request_latency_percentiles(spark, sf_small).collect()}
    lat = (
        sweeps._responses(spark, sf_small)
        .select("endpoint", ((F.unix_micros("finished_at") - F.unix_micros("requested_at")) / 1000.0).alias("ms"))
        .toPandas()
    )
    import math
    for endpoint, grp in lat.groupby("endpoint"):
        v = sorted(grp["ms"])
        n = len(v)
        row = got[endpoint]
        assert row.requests == n
        for q, val in [(0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)]:
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= val <= hi


def test_assembled_messages_are_published(spark, sf_tiny, tmp_path):
    topic = str(tmp_path / "topic")
    messages = sweeps.assemble_sweep_messages(spark, sf_tiny, path=topic).select("key", "value")
    sent = spark.read.parquet(topic)
    assert sent.count() == messages.count() > 0
    assert sent.exceptAll(messages).isEmpty()
