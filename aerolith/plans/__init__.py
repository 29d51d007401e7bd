"""Runnable jobs: each reads the stored tables under a data folder.

Every job is a function ``job(spark, data_dir) -> DataFrame``. Tables are
Parquet data sets named ``<data_dir>/<table>.parquet``. Jobs that write
tables put them under the session's ``spark.checkpoint.dir``.
"""
