"""Publishing the result tables: counts, contents and idempotence."""

from __future__ import annotations

from aerolith.plans import analyses, publish
from tests.compare import assert_same_rows, duckdb_result


def test_refresh_matches_sql_and_is_idempotent(spark, sf_small, tmp_path):
    target = str(tmp_path / "published")
    first = publish.refresh_result_tables(spark, sf_small, location=target).toPandas()
    assert_same_rows(first, duckdb_result(sf_small, "refresh_result_tables"))
    second = publish.refresh_result_tables(spark, sf_small, location=target).toPandas()
    assert_same_rows(first, second)
    high = spark.read.parquet(f"{target}/HighPollution").toPandas()
    assert_same_rows(high, analyses.top_countries_pm10(spark, sf_small).toPandas())
    cells = spark.read.parquet(f"{target}/Distribution").toPandas()
    assert_same_rows(cells, analyses.pm10_distribution_cells(spark, sf_small).toPandas())
    assert not (tmp_path / "published" / "_staging").exists() or not any((tmp_path / "published" / "_staging").iterdir())
