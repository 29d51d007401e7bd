"""Command-line runner: ``python -m aerolith JOB DATA_DIR [--out PATH]``.

Jobs are the public functions of the ``aerolith.plans`` modules that take
``(spark, data_dir)``. The result is written as Parquet to ``--out`` or a
few rows are printed. The session comes from ``SparkSession.builder``, so
``spark-submit`` settings (master, checkpoint folder) apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import aerolith.plans as plans

_SKIP = {"oracle"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name in _SKIP:
            continue
        module = importlib.import_module(f"aerolith.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerolith", description="Run an aerolith job.")
    parser.add_argument("job", nargs="?", help="job name; omit with --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet data sets")
    parser.add_argument("--out", help="write the result as Parquet here (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = SparkSession.builder.appName(f"aerolith-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
