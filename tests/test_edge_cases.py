"""Operator edge cases on small rows built here (all values made up)."""

from __future__ import annotations

import pytest
from aerolith.operators import observations as ops


def test_correlation_null_handling(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 9.0)], "x double, y double")
    zero = ops.correlations(df, pairs=[("x", "y")], nulls="zero").first().pearson
    pairwise = ops.correlations(df, pairs=[("x", "y")], nulls="pairwise", with_count="n").first()
    assert zero == pytest.approx(-0.302636, abs=1e-6)
    assert pairwise.pearson == pytest.approx(1.0) and pairwise.n == 3


@pytest.mark.parametrize("rows", [[(5.0, 1.0), (5.0, 2.0)], [(1.0, 2.0)], []])
def test_correlation_degenerate_is_null(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    out = ops.correlations(df, pairs=[("x", "y")]).collect()
    assert len(out) == 1 and out[0].pearson is None


def test_cells_round_half_away_without_negative_zero(spark):
    df = spark.createDataFrame([(0.25, -0.25), (-0.04, 1.15)], "Lat double, Lon double")
    got = [(r.lat_int, r.lon_int) for r in ops.with_cell(df).collect()]
    assert got == [(0.3, -0.3), (0.0, 1.2)]
    assert str(got[1][0]) == "0.0"


def test_capital_box_edges_and_overlaps(spark):
    obs = spark.createDataFrame([(1.1, 1.0, 10.0), (1.0, 0.9, 20.0), (1.2, 1.0, 30.0), (5.0, 5.0, 40.0)],
                                "Lat double, Lon double, NO2 double")
    caps = spark.createDataFrame([("A", "1.0", "1.0"), ("B", " 1.15 ", "1.0"), ("C", "1,0", "1.0")],
                                 "capital string, capital_lat string, capital_lng string")
    got = {r.capital: (r.NO2, r.matches) for r in ops.capital_mean(obs, caps, with_matches=True).collect()}
    # 1.1 lies on A's upper edge and inside B's box; 1.2 only inside B's; C has no readable latitude.
    assert got == {"A": (15.0, 2), "B": (20.0, 2)}


def test_top_k_ties_and_null_means(spark):
    rows = [(f"N{i:02d}", float(100 - i)) for i in range(9)] + [("Zed", 50.0), ("Abe", 50.0), ("Nul", None)]
    df = spark.createDataFrame(rows, "country string, PM10 double")
    top = [r.country for r in ops.top_k(df, "PM10", "country", 10).collect()]
    assert top[-1] == "Abe" and "Zed" not in top
    ranked = {r.country: r.rank for r in ops.rank_all(df, "PM10", "country").collect()}
    assert ranked["Nul"] == 12 and ranked["Abe"] == 10 and ranked["Zed"] == 11


def test_country_join_drops_unknown_and_repeats_duplicates(spark):
    obs = spark.createDataFrame([("PL", 10.0), ("XK", 20.0), ("DE", None)], "country string, PM10 double")
    lookup = spark.createDataFrame([("PL", "Poland"), ("PL", "Poland"), ("DE", "Germany")], "Code string, Country string")
    got = {r.country: r.PM10 for r in ops.country_mean(obs, lookup).collect()}
    assert got == {"Poland": 10.0, "Germany": None}
    assert ops.country_names(obs, lookup).count() == 3


def test_exclusion_keeps_no_country(spark):
    obs = spark.createDataFrame([(c,) for c in ["DZ", "IQ", "TN", None, "no country", "PL", "dz"]], "country string")
    assert sorted(r.country for r in ops.kept_observations(obs).collect()) == ["PL", "dz", "no country"]


def test_exact_mean_half_cases(spark):
    df = spark.createDataFrame([("a", 0.05), ("a", 0.1), ("b", 0.25), ("b", 0.2), ("c", None)], "g string, x double")
    from aerolith.functions.numeric import exact_mean
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    # 0.075 -> 0.1 and 0.225 -> 0.2 when computed exactly; none -> NULL.
    assert got == {"a": 0.1, "b": 0.2, "c": None}


def test_exact_mean_keeps_small_places(spark):
    from aerolith.functions.numeric import exact_mean
    df = spark.createDataFrame([(0.0499999,), (0.0499999,)], "x double")
    assert df.agg(exact_mean("x")).first()[0] == 0.0
    assert df.agg(exact_mean("x", None)).first()[0] == 0.0499999


def test_single_json_object(spark):
    from aerolith.functions.text import is_json_object
    cases = {'{"a":1}': True, ' {"a":1,"a":2} ': True, '{"a":1}] junk': False, '{"a":1}} junk': False, '{"a":1},{"b":2}': False,
             '{"a":1},"b":2': False, '{"a":1': False, "{'a':1}": False, '{"a":NaN}': False, "[1]": False, "": False, None: False}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == list(cases.values())


def test_ill_typed_fields_and_items(spark):
    from aerolith.operators.records import records_to_observations
    # Made-up message: a number in the item list, a number for a name, an object for a country.
    value = (b'{"pollution":{"list":[5,{"dt":7,"components":{"pm10":"x","no":2.5}}]},'
             b'"weather":{"name":123,"sys":{"country":{"a":1}},"weather":[{"description":"rain"}]}}')
    df = spark.createDataFrame([(b"PL", value, "t", 0, 1)], "key binary, value binary, topic string, partition int, offset bigint")
    rows = records_to_observations(df.selectExpr("*", "timestamp'2025-01-01' AS timestamp", "0 AS timestampType")).collect()
    assert sorted((r.pollution_dt is None, r.NO, r.PM10, r.location_name, r.sys_country, r.weather_description) for r in rows) == [
        (False, 2.5, None, None, None, "rain"), (True, None, None, None, None, "rain")]
