"""Readers: stored tables, lookup files, message records and result tables."""

from aerolith.sources.lookups import read_capital_csv, read_country_csv
from aerolith.sources.messages import read_records, read_record_stream
from aerolith.sources.tables import read_result_table, read_table

__all__ = [
    "read_capital_csv",
    "read_country_csv",
    "read_record_stream",
    "read_records",
    "read_result_table",
    "read_table",
]
