"""Output sinks for Parquet tables, CSV reports and trained models."""

from duebook.sinks.reports import Report
from duebook.sinks.tables import KeyedTable, PartitionedTable, Table, clustered_by
from duebook.sinks.warehouse import Warehouse

__all__ = [
    "KeyedTable",
    "PartitionedTable",
    "Report",
    "Table",
    "Warehouse",
    "clustered_by",
]
