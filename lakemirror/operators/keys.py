"""Build row keys by concatenating an event's primary key values with ``|``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lakemirror.frames import evaluate_once
from lakemirror.functions.conversion import convert_column_sql
from lakemirror.functions.sql_text import identifier, literal
from lakemirror.model import TargetColumn, TargetSchema
from lakemirror.operators.catalog import primary_keys
from lakemirror.operators.events import KEY_IMAGE, TABLE, deduplicate_events, row_events
from lakemirror.operators.lookup import join_lookup
from lakemirror.operators.routing import Tables, is_listed, table_events

ROW_KEY = (*TABLE, "row_key")
KEY_SEPARATOR = "|"


def with_row_key(events: DataFrame) -> DataFrame:
    """Add ``row_key`` to events that have an ``image`` and their table's ``key_columns``.

    The row key is null if the table has no primary key, or if any key value is missing or null.
    """
    concat_sql = f"aggregate(key_columns, '', (key, name) -> key || '{KEY_SEPARATOR}' || image[name])"
    return evaluate_once(events, row_key=f"substr({concat_sql}, 2)")


def with_catalog_key(
    events: DataFrame, catalog_columns: DataFrame, tables: Tables | None = None
) -> DataFrame:
    """Apply :func:`with_row_key` using the catalog's primary keys, optionally only for ``tables``."""
    selected_columns = (
        catalog_columns if tables is None else catalog_columns.where(is_listed(tables))
    )
    return with_row_key(
        join_lookup(events, primary_keys(selected_columns), TABLE, "left")
    )


def keyed_events(
    messages: DataFrame,
    catalog_columns: DataFrame,
    ops: Sequence[str],
    tables: Tables | None = None,
    images: Sequence[str] = KEY_IMAGE,
) -> DataFrame:
    """Return row events that match ``ops`` and have a row key, optionally only for ``tables``."""
    if tables is None:
        events = row_events(messages, ops, images)
    else:
        events = table_events(messages, tables, ops, images)
    return with_catalog_key(events, catalog_columns, tables).where(
        "row_key is not null"
    )


def target_events(
    messages: DataFrame, schema: TargetSchema, ops: Sequence[str]
) -> DataFrame:
    """Return one target table's row events that match ``ops`` and have a full key in ``image``."""
    not_null_checks = (
        f"image[{literal(column.name)}] is not null" for column in schema.key
    )
    return table_events(messages, [schema.table], ops, KEY_IMAGE).where(
        " and ".join(not_null_checks)
    )


def typed_image(columns: Iterable[TargetColumn]) -> list[Column]:
    """Extract ``columns`` from ``image`` and convert them to their target types."""

    def to_typed_column(column: TargetColumn) -> Column:
        value = convert_column_sql(
            f"image[{literal(column.name)}]", column.name, column.type
        )
        return expr(f"{value} as {identifier(column.name)}")

    return [to_typed_column(column) for column in columns]


def deduplicate_keyed_events(events: DataFrame, *keep_columns: str) -> DataFrame:
    """Deduplicate events using ``row_key`` instead of a digest: a row changes once per position."""
    return deduplicate_events(events, *keep_columns, identity="row_key")
