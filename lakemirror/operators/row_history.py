"""Row-level change history. ``events`` are keyed row events and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct, when

from lakemirror.frames import with_hash_prefix
from lakemirror.model import TargetSchema
from lakemirror.operators.events import (
    CREATE,
    DELETE,
    LOG_ORDER,
    POSITION_COLUMNS,
    READ,
    TABLE,
    commit_day,
    deduplicate_events,
    log_chunk,
    log_order,
)
from lakemirror.operators.keys import ROW_KEY, deduplicate_keyed_events, typed_image
from lakemirror.operators.ordered import (
    Ordering,
    count_before,
    min_after,
    with_previous,
    with_running_aggregates,
)


def latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest event for each row, by log order."""
    latest = F.max(struct(*LOG_ORDER, "op")).alias("last")
    event_fields = (f"last.{name}" for name in ("msg_id", "op", *POSITION_COLUMNS))
    return (
        events.groupBy(*with_hash_prefix(*ROW_KEY))
        .agg(latest)
        .select(*ROW_KEY, *event_fields)
    )


def stale_rows(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Count total and stale (deleted at the source) rows per target when deletes are ignored."""
    latest = F.max(struct(*LOG_ORDER, "op", "commit_ms")).alias("last")
    is_stale = f"last.op = '{DELETE}'"
    return (
        events.groupBy(*with_hash_prefix(*ROW_KEY))
        .agg(latest, expr(f"bool_or(op != '{DELETE}') as is_stored"))
        .where("is_stored")
        .unionByName(targets.select(*TABLE), allowMissingColumns=True)
        .groupBy(*TABLE)
        .agg(
            expr("count(row_key) as target_rows"),
            expr(f"count_if({is_stale}) as stale_rows"),
            expr(f"min(if({is_stale}, last.commit_ms, null)) as oldest_delete_ms"),
        )
    )


def net_changes_by_day(events: DataFrame) -> DataFrame:
    """Return the net change per row and commit day: insert, update, delete or transient."""
    ordered_op = struct(*LOG_ORDER, "op")
    daily = (
        deduplicate_keyed_events(events, "commit_ms")
        .groupBy("row_key", *TABLE, commit_day())
        .agg(
            F.min(ordered_op).alias("first"),
            F.max(ordered_op).alias("last"),
            count("*").alias("changes"),
        )
    )
    existed_before = col("first.op") != CREATE
    exists_after = col("last.op") != DELETE
    net_op = (
        when(existed_before & exists_after, "update")
        .when(existed_before, "delete")
        .when(exists_after, "insert")
        .otherwise("transient")
    )
    last_msg_id = col("last.msg_id").alias("last_msg_id")
    return daily.select(
        *ROW_KEY, "commit_day", net_op.alias("net_op"), "changes", last_msg_id
    )


def changed_columns(updates: DataFrame) -> DataFrame:
    """Return one row per update and column whose value changed or whose old value is unknown."""
    changes = expr(
        """filter(
            transform(map_entries(after), cell -> named_struct(
                'column_name', cell.key,
                'old_known', map_contains_key(before, cell.key) <=> true,
                'old_text', try_element_at(before, cell.key),
                'new_text', cell.value)),
            change -> not (change.old_known and change.old_text <=> change.new_text))"""
    )
    deduplicated = deduplicate_keyed_events(
        updates.withColumn("changes", changes), "commit_ms", "changes"
    )
    return deduplicated.select("msg_id", *ROW_KEY, "commit_ms", inline("changes"))


def row_versions(events: DataFrame, schema: TargetSchema) -> DataFrame:
    """Build a table's SCD Type 2 history: a version per write, valid until the key's next event."""
    key = struct(*typed_image(schema.key))
    values = struct(*typed_image(column for column in schema.base if not column.is_key))
    typed_events = events.withColumns({"key": key, "cells": values})
    changes = deduplicate_events(typed_events, "cells", "commit_ms", identity="key")
    is_write = col("op") != DELETE
    windowed = with_running_aggregates(
        changes.drop(*TABLE),
        Ordering(["key"], LOG_ORDER, log_chunk()),
        earlier=count_before(is_write),
        following=min_after(struct(log_order(), "commit_ms", "op")),
    )
    return windowed.where(is_write).selectExpr(
        "key.*",
        "earlier + 1 as version",
        "cells.*",
        "commit_ms as valid_from_ms",
        "following.commit_ms as valid_to_ms",
        "following.op as ended_by",
    )


def lost_changes(events: DataFrame) -> DataFrame:
    """Find events inconsistent with the row's previous event, indicating a missing change."""
    paired = with_previous(
        deduplicate_keyed_events(events, "before", "after"),
        Ordering(["row_key", *TABLE], LOG_ORDER, log_chunk()),
        "previous",
        struct("msg_id", "op", "after"),
    )
    op = col("op")
    was_deleted = col("previous.op") == DELETE
    has_image_mismatch = expr(
        """exists(map_entries(before), cell -> map_contains_key(previous.after, cell.key)
            and previous.after[cell.key] is distinct from cell.value)"""
    )
    finding = (
        when(op == CREATE, when(~was_deleted, "missing_delete"))
        .when(was_deleted, "missing_create")
        .when(has_image_mismatch, "missing_update")
    )
    previous_msg_id = col("previous.msg_id").alias("previous_msg_id")
    return (
        paired.where(op != READ)
        .select("msg_id", *ROW_KEY, previous_msg_id, finding.alias("finding"))
        .where("finding is not null")
    )
