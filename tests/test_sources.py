"""Lookup CSV readers, result-table reads and the reverse-geocode fetch."""

from __future__ import annotations

import json

from aerolith.operators import acquire
from aerolith.operators.observations import parsed_capitals
from aerolith.plans import analyses, publish
from tests.compare import assert_same_rows
from aerolith.sources.lookups import read_capital_csv, read_country_csv


def test_lookup_csvs(spark, tmp_path):
    # Made-up lookup files: a quoted name with a comma and a comma decimal.
    countries = tmp_path / "countries.csv"
    countries.write_text('Code,Country,Region\nPL,Poland,Europe\nKR,"Korea, Republic of",Asia\n', encoding="utf-8")
    capitals = tmp_path / "capitals.csv"
    capitals.write_text("capital,capital_lat,capital_lng,extra\nWarsaw,52.23,21.01,x\nOddtown,\"51,5\",4.0,y\n",
                        encoding="utf-8")
    c = {r.Code: r.Country for r in read_country_csv(spark, str(countries)).collect()}
    assert c == {"PL": "Poland", "KR": "Korea, Republic of"}
    caps = read_capital_csv(spark, str(capitals))
    assert caps.columns == ["capital", "capital_lat", "capital_lng"]
    parsed = {r.capital: (r.lat, r.lng) for r in parsed_capitals(caps).collect()}
    assert parsed == {"Warsaw": (52.23, 21.01), "Oddtown": (None, 4.0)}


def test_ranked_reads(spark, sf_small, tmp_path):
    target = str(tmp_path / "published")
    publish.refresh_result_tables(spark, sf_small, location=target).collect()
    caps = [r.NO2 for r in publish.ranked_capitals(spark, target).collect()]
    assert caps == sorted(caps, reverse=True) and 0 < len(caps) <= 10
    countries = publish.ranked_countries(spark, target).collect()
    assert 0 < len(countries) <= 10
    grid = publish.published_correlation_grid(spark, target).toPandas()
    direct = analyses.correlation_strength_grid(spark, sf_small).toPandas()
    assert_same_rows(grid, direct)


def test_fetch_locations(spark):
    def transport(endpoint, lat, lon):
        # Made-up geocoder: sea below latitude 41.
        if lat < 41:
            return 200, "[]"
        return 200, json.dumps([{"name": "Town", "country": "PL", "lat": lat, "lon": lon}])

    points = spark.createDataFrame([(1, 40.0, 20.0), (1, 42.0, 20.0)], "sweep_id long, lat double, lon double")
    got = {r.lat: json.loads(r.location_json) for r in acquire.fetch_locations(points, transport).collect()}
    assert got[40.0] == [] and got[42.0][0]["country"] == "PL"
