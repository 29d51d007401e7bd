"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from aerolith import cli


def test_runs_a_job_to_parquet(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["top_countries_pm10", sf_tiny, "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).columns == ["country", "PM10"]
