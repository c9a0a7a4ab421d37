"""Reports on target schemas, column profiles and sync data loss, built from warehouse records."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from lakemirror.frames import create_local_df, union_all
from lakemirror.functions.conversion import is_unconvertible_sql, column_type_sql
from lakemirror.functions.sql_text import identifier, literal
from lakemirror.jobs.sync import CREATED, SHARED_JOB
from lakemirror.model import TARGET_DATABASE, TableName
from lakemirror.operators.events import POSITION_COLUMNS, TABLE
from lakemirror.operators.routing import is_listed
from lakemirror.operators.row_state import KEY
from lakemirror.sinks.published import find_unpublishable_tables
from lakemirror.sinks.target import Target
from lakemirror.sinks.warehouse import Warehouse
from lakemirror.streaming.table_sync import DDL_NOT_APPLIED

FAILED_CONVERSION = "failed_conversion"
UNKNOWN_COLUMN = "unknown_column"

_DESCRIPTION_SCHEMA = (
    "db string, tbl string, ordinal int, target_name string, status string, column_name string,"
    " target_type string, is_key boolean, column_comment string"
)
_PROFILE_SCHEMA = (
    "db string, tbl string, ordinal int, target_name string, column_name string,"
    " target_type string, column_comment string, table_rows bigint, filled_rows bigint,"
    " distinct_values bigint"
)


def describe_targets(
    warehouse: Warehouse, statuses: Mapping[TableName, str]
) -> DataFrame:
    """Return a row per stored column of each created target, and a status row per skipped table."""
    rows = []
    for table, status in statuses.items():
        target_name = f"{TARGET_DATABASE}.{table.route}"
        if status != CREATED:
            rows.append((*table, 0, target_name, status, None, None, None, None))
            continue
        for ordinal, column in enumerate(
            warehouse.target(table).schema.columns, start=1
        ):
            metadata = (column.name, column.type, column.is_key, column.comment)
            rows.append((*table, ordinal, target_name, status, *metadata))
    return create_local_df(warehouse.spark, rows, _DESCRIPTION_SCHEMA)


def profile_published(
    spark: SparkSession, database: str, tables: Collection[TableName]
) -> DataFrame:
    """Profile the published ``tables`` by querying their SQL views.

    Returns each column's type and comment, with its total, non-null and distinct counts.
    """
    published = set(tables) - find_unpublishable_tables(tables).keys()
    profiles = (_profile_table(spark, database, table) for table in sorted(published))
    return union_all(spark, profiles, _PROFILE_SCHEMA)


def loss_report(warehouse: Warehouse, tables: Collection[TableName]) -> DataFrame:
    """Count the values and messages the shared sync could not write for ``tables``, by reason.

    ``loss`` is either a reason from :func:`lost_values`, counted per ``column_name``, or the
    rejection reason for entire messages.
    """
    rejected_df = (
        warehouse.set_aside(SHARED_JOB)
        .read()
        .where(is_listed(tables))
        .where(f"reason != '{DDL_NOT_APPLIED}'")
        .selectExpr(*TABLE, "reason as loss", "'' as column_name", "1 as lost")
    )
    lost_value_dfs = (
        lost_values(warehouse.target(table)).selectExpr(
            *map(literal, table), "loss", "column_name", "1"
        )
        for table in tables
    )
    return (
        reduce(DataFrame.union, lost_value_dfs, rejected_df)
        .groupBy(*TABLE, "loss", "column_name")
        .agg(F.sum("lost").alias("lost"))
    )


def lost_values(target: Target) -> DataFrame:
    """Return one row per value the target could not store, deduplicating redelivered events.

    ``loss`` is evaluated against the current target schema, so it doesn't matter whether a value
    arrived before or after the DDL statement that added its column.
    """
    schema = target.schema
    values_df = target.lost_values.read().drop("op")
    if schema.added:
        # Late-arriving DDL may give an added column a type its stored raw values can't convert to.
        values_df = values_df.unionByName(
            target.deciding_cells([c.name for c in schema.added])
        )
    target_type = column_type_sql("column_name", schema.columns)
    loss_reason = f"""case
        when target_type is null then '{UNKNOWN_COLUMN}'
        when {is_unconvertible_sql("text", "target_type")} then '{FAILED_CONVERSION}' end"""
    return (
        values_df.where("text is not null")
        .selectExpr("*", f"{target_type} as target_type")
        .selectExpr(
            KEY,
            *(f"at.{name}" for name in POSITION_COLUMNS),
            "column_name",
            f"{loss_reason} as loss",
        )
        .where("loss is not null")
        .distinct()
    )


def _profile_table(spark: SparkSession, database: str, table: TableName) -> DataFrame:
    """Profile a table, casting values to strings so that one aggregation covers all columns."""
    df = spark.sql(f"select * from {identifier(database)}.{identifier(table.route)}")
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    string_exprs = ", ".join(
        f"string({identifier(name)}{' + 0' if data_type in ('float', 'double') else ''})"
        for name, data_type in df.dtypes
    )
    unpivoted_df = df.selectExpr(
        f"posexplode(array({string_exprs})) as (place, text)", "1 as rows"
    )
    placeholder_df = spark.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "null", "0"
    )

    def column_metadata_sql(values: Iterable[str], alias: str) -> str:
        return f"array({', '.join(map(literal, values))})[place] as {alias}"

    counts = (
        F.sum("rows").alias("table_rows"),
        count("text").alias("filled_rows"),
        count_distinct("text").alias("distinct_values"),
    )
    column_stats_df = unpivoted_df.union(placeholder_df).groupBy("place").agg(*counts)
    return column_stats_df.selectExpr(
        *(
            f"{literal(table.db)} as db",
            f"{literal(table.tbl)} as tbl",
            "place + 1 as ordinal",
        ),
        f"{literal(f'{database}.{table.route}')} as target_name",
        column_metadata_sql(df.columns, "column_name"),
        column_metadata_sql((data_type for _, data_type in df.dtypes), "target_type"),
        column_metadata_sql(
            (field.metadata.get("comment", "") for field in df.schema), "column_comment"
        ),
        "* except (place)",
    )
