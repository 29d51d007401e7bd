"""Record jobs against their DuckDB statements, plus parser edge cases."""

from __future__ import annotations

import json

import pytest

from aerolith.operators import records as ops
from aerolith.plans import records
from aerolith.schemas import RECORD_SCHEMA
from tests.compare import assert_same_rows, duckdb_result

JOBS = [
    "decode_message_records",
    "backfill_ingest_observations",
    "rejected_messages",
    "replayed_records",
    "producer_retry_duplicates",
    "late_messages",
    "partition_key_skew",
    "message_aqi_by_country",
    "message_weather_conditions",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    fn = getattr(records, name)
    if name in ("backfill_ingest_observations", "rejected_messages"):
        got = fn(spark, data_dir, target=str(tmp_path / name))
    else:
        got = fn(spark, data_dir)
    want = duckdb_result(data_dir, name)
    assert_same_rows(got.toPandas(), want)


def _envelope(pm10=14.2, items=1, pressure=1012, conditions=1, sys=True, country="PL"):
    item = {"main": {"aqi": 2}, "dt": 1704067200,
            "components": {"co": 230.3, "no": 0.4, "no2": 12.5, "o3": 61.0, "so2": 3.1,
                           "pm2_5": 9.8, "pm10": pm10, "nh3": 1.1}}
    weather = {"coord": {"lon": 21.01, "lat": 52.23},
               "weather": [{"id": 804, "main": "Clouds", "description": "overcast", "icon": "04n"}] * conditions,
               "main": {"temp": 275.4, "pressure": pressure, "humidity": 88},
               "visibility": 10000, "wind": {"speed": 3.6}, "clouds": {"all": 100}, "timezone": 3600,
               "name": "Warsaw", "extra": {"unknown": True}}
    if sys:
        weather["sys"] = {"country": country, "sunrise": 1704091500, "sunset": 1704119600}
    return json.dumps({"pollution": {"coord": {"lon": 21.01, "lat": 52.23}, "list": [item] * items},
                       "weather": weather})


def _records(spark, values):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"PL", None if v is None else v.encode(), "t", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_flatten_edge_cases(spark):
    # Made-up envelopes covering list sizes, ill-typed fields and empty arrays.
    values = [
        _envelope(items=2),
        _envelope(items=0),
        _envelope(pressure=1012.5),
        _envelope(conditions=0),
        _envelope(pm10=None),
        "not json",
        _envelope()[:-5],
        _envelope() + " trailing",
        "[1, 2]",
        None,
        "",
    ]
    obs = ops.records_to_observations(_records(spark, values)).collect()
    assert len(obs) == 2 + 1 + 1 + 1
    assert sorted(r.pressure for r in obs if r.pressure is None) == [None]
    assert sum(r.weather_description is None for r in obs) == 1
    assert sum(r.PM10 is None for r in obs) == 1
    rejected = {r.offset: r.reason for r in ops.rejected_records(_records(spark, values)).collect()}
    assert rejected == {1: "no_items", 5: "not_json", 6: "not_json", 7: "not_json", 8: "not_json",
                        9: "not_json", 10: "not_json"}


def test_replay_counts_once(spark):
    recs = _records(spark, [_envelope(), _envelope()])
    doubled = recs.unionByName(recs)
    assert ops.records_to_observations(doubled).count() == 2
    assert ops.replayed_records(doubled).count() == 2


@pytest.mark.parametrize("report", [ops.late_messages, ops.items_by_key_and_aqi, ops.weather_condition_counts])
def test_reports_count_replays_once(spark, report):
    recs = _records(spark, [_envelope(), _envelope(), "no json"])
    assert sorted(map(str, report(recs.unionByName(recs)).collect())) == sorted(map(str, report(recs).collect()))


def test_items_of_a_replayed_record_count_once(spark):
    recs = _records(spark, [_envelope(items=2), "no json", None])
    once = ops.record_items(recs)
    twice = ops.record_items(recs.union(recs))
    assert once.count() == 4
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
