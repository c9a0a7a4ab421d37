"""A Parquet export of a source server's catalog and tables, for clusters that cannot reach it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakemirror.model import TableName, TargetSchema
from lakemirror.operators.catalog import existing_columns
from lakemirror.sources.catalog import catalog_columns, catalog_tables

_CATALOG_DATABASE = "information_schema"


@dataclass(frozen=True)
class SourceExport:
    """An export ``folder`` with each source and catalog table at ``<db>/<tbl>``, in lowercase."""

    spark: SparkSession
    folder: str

    def catalog(self) -> DataFrame:
        """Return the column metadata of all tables."""
        tables_df = catalog_tables(self._read(_CATALOG_DATABASE, "tables"))
        return existing_columns(
            tables_df, catalog_columns(self._read(_CATALOG_DATABASE, "columns"))
        )

    def count(self, table: TableName) -> int:
        """Return the row count of ``table``."""
        return self._read(*table).count()

    def snapshot(self, schema: TargetSchema) -> DataFrame:
        """Read the exported snapshot of a target's source table."""
        return self._read(*schema.table)

    def _read(self, db: str, tbl: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{db}/{tbl}")
