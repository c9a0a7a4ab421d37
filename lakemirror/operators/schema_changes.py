"""Extract DDL statements, added columns and table schemas from schema change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, max_by, row_number, struct, when

from lakemirror.frames import with_hash_prefix
from lakemirror.functions.ddl import added_columns_sql
from lakemirror.functions.json_text import with_json_object
from lakemirror.functions.type_maps import add_column_type_sql
from lakemirror.model import UPDATE_TIME_COLUMN
from lakemirror.operators.catalog import COLUMN_KEY, map_column_types
from lakemirror.operators.events import (
    LOG_ORDER,
    NO_IMAGES,
    TABLE,
    all_events,
    deduplicate_events,
    is_raw,
    log_chunk,
    log_order,
    row_events,
)
from lakemirror.session import checkpoint_df

_HISTORY_RECORD_SCHEMA = (
    "ddl string, tableChanges array<struct<table struct<primaryKeyColumnNames array<string>,"
    " columns array<struct<name string, typeName string, position int>>>>>"
)


def schema_events(messages: DataFrame) -> DataFrame:
    """Return the schema events in ``messages``, prefiltering raw payloads to reduce parsing."""
    if is_raw(messages):
        messages = messages.where(
            r"contains(payload, 'historyRecord') or contains(payload, '\\u')"
        )
    return all_events(messages, NO_IMAGES).where("history_record is not null")


def parse_history_record(events: DataFrame) -> DataFrame:
    """Parse ``history_record`` into ``ddl`` and the resulting table schema, ``description``.

    Both are null for row events and for records that aren't a single complete JSON object.
    """
    parsed = with_json_object(
        events, "_record", "history_record", _HISTORY_RECORD_SCHEMA
    )
    return parsed.selectExpr(
        "* except (_record)",
        "_record.ddl",
        "get(_record.tableChanges, 0).table as description",
    )


def column_additions(events: DataFrame) -> DataFrame:
    """Return one row per column added by a schema event, with ``item_no`` and ``target_type``."""
    # Use an outer generator so Spark doesn't infer a filter that parses each statement twice.
    explode_sql = f"posexplode_outer({added_columns_sql('ddl')}) as (index, added)"
    target_type = f"{add_column_type_sql('added.type_text')} as target_type"
    return (
        parse_history_record(events)
        .selectExpr(*TABLE, *LOG_ORDER, explode_sql)
        .where("index is not null")
        .selectExpr(*TABLE, *LOG_ORDER, "index + 1 as item_no", "added.*", target_type)
    )


def logged_additions(messages: DataFrame) -> DataFrame:
    """Return :func:`column_additions` for an entire log after deduplicating its events."""
    return column_additions(_distinct_schema_events(messages))


def evolved_columns(columns: DataFrame, additions: DataFrame) -> DataFrame:
    """Return each keyed table's target columns: catalog columns, update time, then added columns.

    Duplicate names keep their first type. The update time column overrides any of the same name.
    """
    sort_columns = ("part", "ordinal_position", *LOG_ORDER, "item_no")
    first_def = F.min(struct(*sort_columns, "target_type", "is_key", "origin")).alias(
        "first"
    )
    table_window = Window.partitionBy(*TABLE)
    return (
        _candidate_columns(columns, additions)
        .groupBy(*COLUMN_KEY)
        .agg(first_def)
        .select(
            *TABLE,
            row_number().over(table_window.orderBy("first")).alias("ordinal"),
            "column_name",
            "first.target_type",
            expr("first.is_key <=> true as is_key"),
            "first.origin",
            bool_or(expr("first.origin = 'stamp'"))
            .over(table_window)
            .alias("has_target"),
        )
        .where("has_target")
        .drop("has_target")
    )


def schema_history(messages: DataFrame) -> DataFrame:
    """Return each table's schema versions, numbered in log order, with their row event counts."""
    column_entry = "struct(c.position, c.name || ':' || c.typeName as text)"
    columns = f"transform(description.columns, c -> {column_entry})"
    versions = checkpoint_df(
        parse_history_record(_distinct_schema_events(messages))
        .where("description is not null")
        .selectExpr(
            *TABLE,
            *LOG_ORDER,
            f"lower(concat_ws(',', sort_array({columns}).text)) as column_list",
            "lower(concat_ws(',', description.primaryKeyColumnNames)) as key_columns",
        )
    )
    counts = _count_events_per_version(
        deduplicate_events(row_events(messages)), versions
    )
    return versions.join(counts, "msg_id").select(
        *TABLE,
        row_number()
        .over(Window.partitionBy(*TABLE).orderBy(*LOG_ORDER))
        .alias("version"),
        *("msg_id", "column_list", "key_columns", "row_events"),
    )


def unapplied_changes(messages: DataFrame, columns: DataFrame) -> DataFrame:
    """Find catalog columns that are missing (``gone``) or ``retyped`` in the latest schema."""
    latest_schemas = (
        parse_history_record(schema_events(messages))
        .where("description is not null")
        .groupBy(*TABLE)
        .agg(max_by("description.columns", log_order()).alias("described"))
    )
    matching_column = "get(filter(described, c -> lower(c.name) = column_name), 0)"
    comparison = columns.join(latest_schemas, list(TABLE)).selectExpr(
        *COLUMN_KEY,
        "lower(data_type) as catalog_type",
        rf"lower(regexp_extract({matching_column}.typeName, '[^\\s(]+', 0)) as current_type",
    )
    return comparison.where("current_type is distinct from catalog_type").selectExpr(
        *COLUMN_KEY,
        "if(current_type is null, 'gone', 'retyped') as finding",
        "catalog_type",
        "current_type",
    )


def _candidate_columns(columns: DataFrame, additions: DataFrame) -> DataFrame:
    """Return all candidate column definitions with their ``origin`` and precedence columns."""
    catalog_columns = map_column_types(columns).selectExpr(
        *COLUMN_KEY,
        "target_type",
        "is_key",
        "'catalog' as origin",
        "1 as part",
        "ordinal_position",
    )
    update_time_columns = catalog_columns.where("is_key").selectExpr(
        *TABLE,
        f"'{UPDATE_TIME_COLUMN}' as column_name",
        "'string' as target_type",
        "'stamp' as origin",
        "2 as part",
    )
    added_columns = additions.selectExpr(
        *COLUMN_KEY,
        "target_type",
        "'added' as origin",
        "3 as part",
        *LOG_ORDER,
        "item_no",
    )
    return (
        catalog_columns.unionByName(added_columns, allowMissingColumns=True)
        .where(col("column_name") != UPDATE_TIME_COLUMN)
        .unionByName(update_time_columns, allowMissingColumns=True)
    )


def _distinct_schema_events(messages: DataFrame) -> DataFrame:
    return deduplicate_events(
        schema_events(messages), "history_record", identity="kind"
    )


def _count_events_per_version(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the ``row_events`` between each schema version (``msg_id``) and the next.

    Events are pre-aggregated by log chunk and version, so the per-table window only sees counts.
    Events before a chunk's first version are attributed to the preceding version.
    """
    timeline = events.selectExpr(*TABLE, *LOG_ORDER, "false as is_version").union(
        versions.selectExpr(*TABLE, *LOG_ORDER, "true")
    )
    chunk_window = Window.partitionBy(*with_hash_prefix(*TABLE, "chunk")).orderBy(
        *LOG_ORDER
    )
    table_window = Window.partitionBy(*TABLE).orderBy("chunk", "since")
    return (
        timeline.withColumn("chunk", log_chunk())
        .withColumn(
            "since", F.max(when(col("is_version"), log_order())).over(chunk_window)
        )
        .groupBy(*TABLE, "chunk", "since")
        .agg(expr("count_if(not is_version) as row_events"))
        .select(
            F.max("since").over(table_window)["msg_id"].alias("msg_id"), "row_events"
        )
        .groupBy("msg_id")
        .agg(expr("sum(row_events) as row_events"))
    )
