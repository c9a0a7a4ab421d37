"""Route events to tables and determine their sync action or rejection reason."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when

from lakemirror.frames import collect_bounded, create_local_df
from lakemirror.functions.json_text import is_json_object_sql
from lakemirror.functions.sql_text import is_in_sql, literal, lookup_sql
from lakemirror.model import HASH_PARTITIONS, DeleteMode, StartMode, TableName
from lakemirror.operators.events import (
    ALL_OPS,
    BOTH_IMAGES,
    BROKEN,
    CREATE,
    DELETE,
    NAME_SEPARATOR,
    OTHER,
    READ,
    SCHEMA,
    UPDATE,
    prefilter_messages,
    row_events,
)

UNROUTED, UNSUPPORTED = "unrouted", "unsupported"
# Assigns each table to one hash partition when rows from many tables are stored together.
TABLE_PARTITION_SQL = f"pmod(hash(db, tbl), {HASH_PARTITIONS})"

# A collection of table names or, for very large sets, a DataFrame of distinct ``db``, ``tbl`` rows.
Tables = Collection[TableName] | DataFrame


def is_listed(tables: Tables) -> Column:
    """Check whether (``db``, ``tbl``) is in ``tables``; never null. Collections need no join."""
    full_name = f"concat(db, {literal(NAME_SEPARATOR)}, tbl)"
    if isinstance(tables, DataFrame):
        return expr(f"coalesce({full_name}, '')").isin(tables.selectExpr(full_name))
    # The ``tbl`` predicate is logically redundant, but can be pushed down to a Parquet scan.
    tbl_filter = is_in_sql("tbl", sorted({tbl for _, tbl in tables}))
    full_name_filter = is_in_sql(full_name, map(NAME_SEPARATOR.join, tables))
    return expr(
        f"db is not null and tbl is not null and {tbl_filter} and {full_name_filter}"
    )


def tables_to_df(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return ``tables`` as a DataFrame with ``db`` and ``tbl`` columns."""
    if isinstance(tables, DataFrame):
        return tables
    return create_local_df(spark, tables, "db string, tbl string")


def table_partitions(tables: DataFrame) -> list[str]:
    """Return the partitions that contain ``tables``, a DataFrame of ``db`` and ``tbl``."""
    partitions = tables.selectExpr(f"string({TABLE_PARTITION_SQL})").distinct()
    return [
        name for (name,) in collect_bounded(partitions, HASH_PARTITIONS, "partitions")
    ]


def table_events(
    messages: DataFrame,
    tables: Tables,
    ops: Sequence[str] | None = None,
    images: Sequence[str] = BOTH_IMAGES,
) -> DataFrame:
    """Return the row events for ``tables``, optionally filtered to ``ops``."""
    if not isinstance(tables, DataFrame):
        messages = prefilter_messages(
            messages, "table", {table.tbl for table in tables}
        )
    return row_events(messages, ops, images).where(is_listed(tables))


def applied_ops(mode: StartMode, delete_mode: DeleteMode) -> list[str]:
    """Return the ops that are applied to a target table."""
    read_ops = [READ] if mode == StartMode.INITIAL else []
    return [
        *read_ops,
        CREATE,
        UPDATE,
        *([] if delete_mode == DeleteMode.IGNORE else [DELETE]),
    ]


def row_action(mode: StartMode, delete_mode: DeleteMode = DeleteMode.IGNORE) -> Column:
    """Return the sync action for a row event, based only on its op."""
    actions = {READ: "read_ignored", DELETE: "delete_ignored"}
    actions |= {
        op: "delete" if op == DELETE else "upsert"
        for op in applied_ops(mode, delete_mode)
    }
    return expr(f"coalesce({lookup_sql('op', actions)}, '{UNSUPPORTED}')")


def rejection_reason(is_routed: Column) -> Column:
    """Return a parsed message's rejection reason; null if it is valid or an unrouted row event.

    Requires the ``image``, ``key_columns`` and ``row_key`` columns from ``with_row_key``.
    """
    message_reason = f"""case kind
        when '{BROKEN}' then if(coalesce(trim(payload), '') = '', 'empty', 'broken')
        when '{OTHER}' then 'not_event'
        when '{SCHEMA}' then if({is_json_object_sql("history_record")}, null, 'unreadable_ddl')
        end"""
    row_reason = f"""case
        when op is null then null
        when not {is_in_sql("op", ALL_OPS)} then 'unsupported_op'
        when image is null then 'no_image'
        when key_columns is null then 'no_table_key'
        when row_key is null then 'no_row_key'
        end"""
    return coalesce(expr(message_reason), when(is_routed, expr(row_reason)))
