"""Landing messages in a named table and publishing from it. All records are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from aerolith.plans.results import messages_to_results
from aerolith.schemas import RECORD_SCHEMA

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def write_records(spark, folder, offsets):
    rows = []
    for offset in offsets:
        value = {"pollution": {"coord": {"lon": 21.0, "lat": 52.2}, "list": [{"components": {"pm10": float(offset), "no2": 1.0}, "dt": 1}]},
                 "weather": {"name": "x", "sys": {"country": "PL"}}}
        rows.append((b"PL", json.dumps(value).encode(), "t", 0, offset, START + dt.timedelta(seconds=offset), 0))
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def lookups(tmp_path):
    countries, capitals = tmp_path / "countries.csv", tmp_path / "capitals.csv"
    countries.write_text('Code,Country\nPL,"Poland, ""north"""\nFR,\n')
    capitals.write_text("capital,capital_lat,capital_lng\nWarsaw,52.23,21.01\n")
    return str(countries), str(capitals)


def test_restart_replay_and_new_records(spark, tmp_path, lookups):
    source, folder = f"{tmp_path}/records", f"{tmp_path}/job"

    def run():
        out = messages_to_results(spark, source, *lookups, "landed_for_test", folder).collect()
        return spark.table("landed_for_test").count(), {r.table_name: (r.name, r.value) for r in out if r.table_name in ("HighPollution", "CapitalPollution")}

    write_records(spark, source, range(4))
    assert run() == (4, {"HighPollution": ('Poland, "north"', 1.5), "CapitalPollution": ("Warsaw", 1.0)})
    assert run()[0] == 4
    write_records(spark, source, range(2, 6))  # two of them again
    spark.sql("DROP TABLE landed_for_test")  # as in a new session without a lasting catalog
    assert run() == (6, {"HighPollution": ('Poland, "north"', 2.5), "CapitalPollution": ("Warsaw", 1.0)})
    assert {"kept_observations", "countries", "capitals"} <= {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert len(spark.table("landed_for_test").columns) == 27
