"""Sweeps from end to end, with a recorded and a live service. All replies are made up."""

from __future__ import annotations

import collections
import json
import os

import pytest

from aerolith.functions.text import country_key
from aerolith.operators.acquire import LiveService
from aerolith.operators.sweeps import geocoded_places
from aerolith.plans.acquire import run_sweeps, sweep_acquisition
from tests.compare import assert_same_rows, duckdb_result

SCHEDULE = "sweep_id long, step double, south double, north double, west double, east double"


@pytest.fixture
def schedule(spark):
    return spark.createDataFrame([(1, 1.0, 40.0, 43.0, 19.0, 22.0)], SCHEDULE)


def reply(endpoint, lat, lon):
    """Fails every pollution request at latitude 40; replies east of 21 name no country."""
    if endpoint == "air_pollution":
        if lat == 40.0:
            return 503, '{"message": "unavailable"}'
        return 200, json.dumps({"coord": {"lon": lon, "lat": lat}, "list": [{"components": {"pm10": 10.0}, "dt": 1}]})
    return 200, json.dumps({"coord": {"lon": lon, "lat": lat}, "sys": {"country": "PL"} if lon < 21 else {}, "name": "x"})


def test_live_sweep_publishes_and_goes_on_after_failures(spark, schedule, tmp_path):
    result = run_sweeps(schedule, LiveService(reply, f"{tmp_path}/ledger", tasks=3), f"{tmp_path}/sweep", publish_format="parquet")
    messages = spark.read.parquet(f"{tmp_path}/sweep/messages").collect()
    assert sorted(m.key for m in messages) == ["PL"] * 4 + ["no country"] * 2
    assert all(set(json.loads(m.value)) == {"pollution", "weather"} for m in messages)
    assert result.points.count() == 9
    summary = result.summary.first()
    assert (summary.messages, summary.failures, summary.minutes) == (6, 3, 0)


def test_a_task_that_fails_halfway_asks_no_answered_point_again(spark, schedule, tmp_path):
    asked, broken = f"{tmp_path}/asked", f"{tmp_path}/broken"

    def breaks_once(endpoint, lat, lon):
        if (endpoint, lat, lon) == ("weather", 41.0, 20.0) and not os.path.exists(broken):
            open(broken, "w").close()
            os._exit(1)  # takes the worker process down in the middle of its points
        with open(asked, "a") as log:
            log.write(f"{endpoint} {lat} {lon}\n")
        return reply(endpoint, lat, lon)

    service = LiveService(breaks_once, f"{tmp_path}/ledger", tasks=1)
    with pytest.raises(Exception):
        run_sweeps(schedule, service, f"{tmp_path}/sweep", publish_format="parquet")
    assert run_sweeps(schedule, service, f"{tmp_path}/sweep", publish_format="parquet").summary.first().messages == 6
    with open(asked) as log:
        counts = collections.Counter(log)
    assert len(counts) == 18 and set(counts.values()) == {1}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_recorded_sweeps_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got, want = sweep_acquisition(spark, data_dir).toPandas(), duckdb_result(data_dir, "sweep_acquisition")
    for frame in (got, want):
        frame["value"] = frame["value"].map(lambda v: json.dumps(json.loads(v), sort_keys=True) if isinstance(v, str) else None)
    assert len(got) and got["sent"].any()
    assert_same_rows(got, want)


def test_recorded_replies_that_give_no_message(spark, tmp_path):
    weather = {40.0: '{"sys":{"country":"FR"},"a":1,"a":2}', 41.0: '{"sys":{"country":5}}', 42.0: '{"sys":"FR"}', 43.0: '{"sys":{"country":null}}', 44.0: '{"sys":null}', 45.0: "{}"}
    rows = [(i, 1, e, lat, 19.0, 200, "{}" if e == "air_pollution" else body) for i, (lat, body) in enumerate(weather.items()) for e in ("air_pollution", "weather")]
    spark.createDataFrame(rows, "request_id long, sweep_id long, endpoint string, lat double, lon double, status int, body string").selectExpr(
        "*", "timestamp'2025-01-01' AS requested_at", "timestamp'2025-01-01' AS finished_at", "string(null) AS error").write.parquet(f"{tmp_path}/api_responses.parquet")
    spark.createDataFrame([(1, 1.0, 40.0, 47.0, 19.0, 20.0)], SCHEDULE).write.parquet(f"{tmp_path}/sweep_schedule.parquet")
    got = {r.lat: (r.sent, r.key) for r in sweep_acquisition(spark, str(tmp_path)).collect()}
    assert got == {40.0: (True, "FR"), 41.0: (False, None), 42.0: (False, None), 43.0: (True, None), 44.0: (False, None), 45.0: (True, "no country"), 46.0: (False, None)}


def test_repeated_member_names_hide_no_country(spark):
    rows = spark.createDataFrame([('{"sys":{"country":"FR"},"a":1,"a":2}',), ('{"sys":{"country":"DE"},"sys":{"country":"FR"}}',)], "body string")
    assert [r[0] for r in rows.select(country_key("body")).collect()] == ["FR", "FR"]
    place = '[{"name":"x","country":"FR","lat":1,"lon":2.5,"names":{"a":1,"a":2}}]'
    reverse = spark.createDataFrame([(1, 1.0, 2.0, "reverse", 1, 200, place)], "sweep_id long, lat double, lon double, endpoint string, request_id long, status int, body string")
    found = geocoded_places(reverse.selectExpr("*", "timestamp'2025-01-01' AS requested_at")).first()
    assert (found.found, found.name, found.country, found.place_lat, found.place_lon) == (True, "x", "FR", 1.0, 2.5)
