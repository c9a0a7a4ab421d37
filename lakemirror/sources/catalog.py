"""Readers for the source catalog and the manually maintained table list. Names are lowercased."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemirror.model import TableName

# The table-list sync keeps each table's schema in memory and commits each table separately.
MAX_LISTED_TABLES = 10_000

_TABLE_NAMES = ("lower(table_schema) as db", "lower(table_name) as tbl")
_COLUMN_METADATA_FIELDS = ("data_type", "column_type", "column_key", "column_comment")


def catalog_tables(df: DataFrame) -> DataFrame:
    """Select ``db`` and ``tbl`` from rows in the ``information_schema.tables`` format."""
    return df.selectExpr(*_TABLE_NAMES)


def catalog_columns(df: DataFrame) -> DataFrame:
    """Select the metadata the sync uses from rows in the ``information_schema.columns`` format."""
    return df.selectExpr(
        *_TABLE_NAMES,
        "lower(column_name) as column_name",
        "int(ordinal_position) as ordinal_position",
        *_COLUMN_METADATA_FIELDS,
    )


def listed_tables(df: DataFrame) -> list[TableName] | DataFrame:
    """Return the distinct tables in the ``db_name`` and ``table_name`` columns, for reports.

    Up to ``MAX_LISTED_TABLES`` names are collected to the driver, so the log can be filtered
    without a join. A longer list is returned as a DataFrame.
    """
    tables_df = df.selectExpr(
        "lower(db_name) as db", "lower(table_name) as tbl"
    ).distinct()
    rows = tables_df.take(MAX_LISTED_TABLES + 1)
    return (
        tables_df
        if len(rows) > MAX_LISTED_TABLES
        else sorted(TableName(*row) for row in rows)
    )


def collect_listed_tables(df: DataFrame) -> list[TableName]:
    """Collect the tables for a sync with one target per table, raising if there are too many."""
    tables = listed_tables(df)
    if isinstance(tables, DataFrame):
        raise ValueError(
            f"more than {MAX_LISTED_TABLES} tables are listed; sync whole databases"
        )
    return tables
