"""aerolith: air-quality and weather analytics on Apache Spark.

The package turns geotagged pollution and weather readings, collected by
repeated sweeps over a latitude/longitude grid, into analyses that scale with
the data: ingest of raw message records (batch or Structured Streaming),
sweep book-keeping, country and capital rankings, correlations, map cells,
time series, data-quality reports, approximate summaries and small models.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; ``aerolith.plans`` wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
