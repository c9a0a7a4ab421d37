"""The warehouse folder that holds the target tables of one source server."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import SparkSession

from lakemirror.functions.names import folder_name, table_folder
from lakemirror.functions.sql_text import identifier
from lakemirror.model import TableName
from lakemirror.sinks.target import Target
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.sources.change_log import MESSAGE_SCHEMA


class Warehouse:
    """A folder of target tables and the dead-letter tables of their sync jobs."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def target(self, table: TableName) -> Target:
        """Return the target for ``table``, whether or not it has been created."""
        return Target(self.spark, f"{self.location}/targets/{table_folder(table)}")

    def set_aside(self, job: str) -> VersionedTable:
        """Get or create the dead-letter table of messages ``job`` did not apply, with reasons."""
        table = VersionedTable(
            self.spark, f"{self.location}/set_aside/{folder_name(job)}"
        )
        table.create(f"{MESSAGE_SCHEMA}, reason string, db string, tbl string")
        return table

    def register_views(self, tables: Collection[TableName]) -> None:
        """Register the current version of each target as a temporary view named ``db_tbl``."""
        name_counts = Counter(table.route for table in tables)
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(f"several tables would be named {duplicates}")
        for table in tables:
            self.target(table).read().createOrReplaceTempView(identifier(table.route))
