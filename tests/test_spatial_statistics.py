"""Map and statistics jobs: DuckDB statements, brute force and error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.operators.observations import kept_observations
from aerolith.plans import statistics
from aerolith.sources.tables import read_table

SQL_JOBS = {
    "pm10_anomalies_zscore": statistics,
    "correlations_by_country": statistics,
    "missing_pm10_imputation": statistics,
}


def _kept_pdf(spark, data_dir, cols):
    return kept_observations(read_table(spark, data_dir, "air_observations")).select(*cols).toPandas()


def test_regression_matches_least_squares(spark, sf_small):
    factors = ["temperature", "pressure", "humidity", "visibility", "wind_speed", "cloudiness"]
    got = {r.term: r for r in statistics.pm10_weather_regression(spark, sf_small).collect()}
    pdf = _kept_pdf(spark, sf_small, ["PM10", *factors]).dropna().astype(float)
    X = np.column_stack([np.ones(len(pdf)), pdf[factors].to_numpy()])
    beta, *_ = np.linalg.lstsq(X, pdf.PM10.to_numpy(), rcond=None)
    for term, b in zip(["intercept", *factors], beta):
        assert got[term].rows == len(pdf)
        assert math.isclose(got[term].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)


def test_regression_singular_gives_nulls(spark):
    # Made-up rows where two factors are constant: the fit is not unique.
    rows = [("PL", float(i), 280.0, 1000, 50, 10000, 1.0 * i, 10) for i in range(20)]
    df = spark.createDataFrame(rows, "country string, PM10 double, temperature double, pressure int, humidity int, "
                                     "visibility int, wind_speed double, cloudiness int")
    from aerolith.operators.models import weather_regression
    out = weather_regression(df).collect()
    assert len(out) == 7 and all(r.coefficient is None for r in out)


def test_quantiles_rank_error(spark, sf_small):
    got = statistics.approx_pm10_quantiles_by_country(spark, sf_small).toPandas().set_index("country")
    pdf = _kept_pdf(spark, sf_small, ["country", "PM10"]).dropna()
    for country, grp in pdf.groupby("country"):
        v = sorted(grp.PM10)
        n = len(v)
        row = got.loc[country]
        assert row.readings == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= row[col] <= hi and row[col] in set(v)


def test_distinct_locations_bounds(spark, sf_small):
    got = statistics.approx_distinct_locations(spark, sf_small).toPandas().set_index("country")
    pdf = read_table(spark, sf_small, "air_observations").select("country", "Lat", "Lon").toPandas()
    pdf = pdf.dropna()
    exact = pdf.drop_duplicates().groupby("country").size()
    for country, n in exact.items():
        est = got.loc[country].locations_est
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_heavy_names_bounds(spark, sf_small):
    got = dict(statistics.approx_heavy_locations(spark, sf_small).select("name", "est_count").collect())
    names = read_table(spark, sf_small, "air_observations").select(
        F.regexp_replace("location_name", r"^\s+|\s+$", "").alias("n")
    ).toPandas().n
    names = names[names.notna() & (names != "")]
    N = len(names)
    counts = names.value_counts()
    for name, c in counts.items():
        if c >= 0.002 * N:
            assert name in got
        if c < 0.001 * N:
            assert name not in got
    for name, est in got.items():
        assert counts[name] <= est <= counts[name] + 0.001 * N


def test_stratified_sample_bounds(spark, sf_small):
    a = statistics.stratified_sample_by_country(spark, sf_small, 0.05, seed=3)
    b = statistics.stratified_sample_by_country(spark, sf_small, 0.05, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = kept_observations(read_table(spark, sf_small, "air_observations"))
    assert a.exceptAll(kept).count() == 0
    sizes = dict(a.groupBy("country").count().collect())
    for country, n in kept.groupBy("country").count().collect():
        k = sizes.get(country, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1


def _distance_km(lat1, lon1, lat2, lon2):
    a, b, c, d = (math.radians(v) for v in (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_sample_does_not_depend_on_file_splits(spark, sf_small):
    from aerolith.operators.approx import stratified_sample

    ids = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("64m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        kept = kept_observations(read_table(spark, sf_small, "air_observations"))
        ids.append(sorted(map(tuple, stratified_sample(kept, 0.05).select("timestamp", "Lat", "Lon").collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert ids[0] and ids[0] == ids[1]
