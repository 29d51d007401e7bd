"""Flattening nested messages gives back the rows they were built from."""

from __future__ import annotations

from aerolith.operators.nest import observations_to_records
from aerolith.operators.records import records_to_observations
from aerolith.session import recommended_conf
from aerolith.sources.tables import read_table
from tests.compare import assert_same_rows


def test_flatten_of_nested_observations_is_identity(spark, odd_dir):
    obs = read_table(spark, odd_dir, "air_observations")
    back = records_to_observations(observations_to_records(obs))
    assert_same_rows(back.toPandas(), obs.toPandas())


def test_recommended_conf_scales_partitions():
    small = recommended_conf(10 * 1024 * 1024, cores=8)
    big = recommended_conf(100 * 1024 ** 4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 200_000


def test_apply_recommended_sizes_from_input(spark, sf_small):
    import os

    from aerolith.session import apply_recommended, input_bytes

    paths = [os.path.join(sf_small, f"{t}.parquet") for t in ("air_observations", "air_messages")]
    assert input_bytes(spark, paths) == sum(os.path.getsize(p) for p in paths)
    keys = list(recommended_conf(0, 1))
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        conf = apply_recommended(spark, paths, cores=4)
        assert spark.conf.get("spark.sql.shuffle.partitions") == conf["spark.sql.shuffle.partitions"] == "8"
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
