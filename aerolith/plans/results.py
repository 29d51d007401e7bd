"""From message records to the published result tables, in one job.

A stream lands the records as rows of an observation table in the catalog. The
four analyses are then computed from one snapshot of that table and replace the
published ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.config import RESULT_TABLES
from aerolith.operators.observations import kept_observations
from aerolith.operators.records import flatten_envelopes, parsed_records
from aerolith.plans.publish import analyse
from aerolith.schemas import RECORD_KEY
from aerolith.sinks.results import replace_tables
from aerolith.sources.lookups import read_capital_csv, read_country_csv
from aerolith.sources.messages import read_record_stream
from aerolith.sources.tables import read_result_table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def land_observations(records: DataFrame, table: str, folder: str, trigger_seconds: float | None = 1.0) -> StreamingQuery:
    """Start appending a stream of records to ``table`` as observations.

    The table's files and the stream's progress are kept in ``folder``, so that a
    restart goes on where the last run stopped, also in a session whose catalog
    has forgotten the table. A record that is delivered again at its offset is
    left out; the offsets seen are kept in a state store on disk. Without
    ``trigger_seconds`` the stream ends when it has read what is there.
    """
    spark = records.sparkSession
    rows = flatten_envelopes(parsed_records(records.dropDuplicates(list(RECORD_KEY))))
    trigger = {"availableNow": True} if trigger_seconds is None else {"processingTime": f"{trigger_seconds} seconds"}
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        return rows.writeStream.trigger(**trigger).toTable(table, format="parquet", path=f"{folder}/observations", checkpointLocation=f"{folder}/progress")
    finally:
        spark.conf.set(_STATE_STORE, before)


def refresh_from_table(spark: SparkSession, table: str, country_csv: str, capital_csv: str, location: str,
                       fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Replace the four published tables by analyses of what ``table`` holds now.

    Registers the views ``kept_observations``, ``countries`` and ``capitals``,
    for queries of one's own. Returns the rows of all four tables as published.
    """
    kept_observations(spark.table(table)).createOrReplaceTempView("kept_observations")
    read_country_csv(spark, country_csv).createOrReplaceTempView("countries")
    read_capital_csv(spark, capital_csv).createOrReplaceTempView("capitals")
    results = analyse(spark.table("kept_observations"), spark.table("countries"), spark.table("capitals"))
    replace_tables(spark, results, location, fmt, options)
    named = {
        "HighPollution": ("country", None, None, None, "PM10"),
        "Correlation": ("weatherFactor", "pollutionFactor", None, None, "pearson"),
        "CapitalPollution": ("capital", None, None, None, "NO2"),
        "Distribution": (None, None, "lat_int", "lon_int", "avg_PM10"),
    }
    out = None
    for name in RESULT_TABLES:
        columns = zip(named[name], ("name", "pollutionFactor", "lat_int", "lon_int", "value"), ("string", "string", "double", "double", "double"))
        rows = read_result_table(spark, location, name, fmt, options).select(
            F.lit(name).alias("table_name"), *((F.col(c) if c else F.lit(None)).cast(kind).alias(new) for c, new, kind in columns))
        out = rows if out is None else out.unionByName(rows)
    return out


def messages_to_results(spark: SparkSession, source: str, country_csv: str, capital_csv: str, table: str, folder: str,
                        source_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Land all records that are there now, then publish the four results.

    ``source`` is a path, or with ``source_format='kafka'`` the topic, whose
    connection ``options`` gives. Running again adds what is new and nothing twice.
    """
    if source_format == "kafka":
        records = read_record_stream(spark, "kafka", options={"subscribe": source, **(options or {})})
    else:
        records = read_record_stream(spark, source_format, source, options)
    query = land_observations(records, table, folder, trigger_seconds=None)
    query.awaitTermination()
    return refresh_from_table(spark, table, country_csv, capital_csv, f"{folder}/results")
