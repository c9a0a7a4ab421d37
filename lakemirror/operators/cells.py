"""Explode row images into cells so that one query plan can handle any number of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, map_keys, max_by, struct, when

from lakemirror.frames import with_hash_prefix
from lakemirror.functions.conversion import VALUE_COLUMNS, convert_values_sql
from lakemirror.operators.catalog import COLUMN_KEY
from lakemirror.operators.events import DELETE, LOG_ORDER, log_order
from lakemirror.operators.keys import ROW_KEY
from lakemirror.operators.lookup import join_lookup

CELL_KEY = (*ROW_KEY, "column_name")


def explode_image_cells(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``after`` into one row per column: ``keep_cols``, ``column_name`` and ``text``."""
    return events.select(*keep_cols, explode("after").alias("column_name", "text"))


def with_target_type(cells: DataFrame, column_types: DataFrame) -> DataFrame:
    """Add each cell's ``target_type``, dropping cells of unknown columns."""
    return join_lookup(
        cells, column_types.select(*COLUMN_KEY, "target_type"), COLUMN_KEY
    )


def convert_cells(cells: DataFrame) -> DataFrame:
    """Add the four typed value columns and flag ``failed`` conversions to ``target_type``."""
    all_null = " and ".join(f"{name} is null" for name in VALUE_COLUMNS)
    converted = cells.selectExpr(
        "*", *convert_values_sql("text", "column_name", "target_type")
    )
    return converted.withColumn("failed", expr(f"text is not null and {all_null}"))


def explode_cell_writes(events: DataFrame) -> DataFrame:
    """Explode keyed events into cell writes, each with its log order in ``at``.

    A delete produces a single cell with a null column name.
    """
    cells = expr(
        f"explode_outer(if(op = '{DELETE}', null, image)) as (column_name, text)"
    )
    return events.select(*ROW_KEY, log_order().alias("at"), cells)


def latest_write_per_column_set(writes: DataFrame) -> DataFrame:
    """Keep the latest write per row and column set, which fully supersedes the earlier ones.

    Most tables log full row images, so this leaves one event per row to explode. Deletes are
    grouped separately.
    """
    latest = max_by(struct(*LOG_ORDER, "op", "image"), log_order()).alias("last")
    group_keys = (
        *with_hash_prefix(*ROW_KEY),
        when(col("op") != DELETE, map_keys("image")),
    )
    return writes.groupBy(*group_keys).agg(latest).select(*ROW_KEY, "last.*")


def latest_write_per_cell(cells: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest write per cell, additionally grouping by ``extra_keys``.

    Partial aggregation combines a hot row's writes before the shuffle.
    """
    latest = F.max(struct("at", "text")).alias("last")
    return (
        cells.groupBy(*with_hash_prefix(*CELL_KEY, *extra_keys))
        .agg(latest)
        .select(*extra_keys, *CELL_KEY, "last.*")
    )


def filter_since_last_delete(cells: DataFrame) -> DataFrame:
    """Keep each row's last delete, if any, and the cells written after it.

    Expects the output of :func:`latest_write_per_cell`.
    """
    deleted_at = expr("max(if(column_name is null, at, null))")
    return (
        cells.withColumn(
            "deleted_at",
            deleted_at.over(Window.partitionBy(*with_hash_prefix(*ROW_KEY))),
        )
        .where("deleted_at is null or at >= deleted_at")
        .drop("deleted_at")
    )


def replay_events(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Replay keyed events, including deletes, onto empty tables and return the non-null cells.

    Superseded events are dropped first. The rest are repartitioned by row key before exploding,
    so cells are never shuffled. Spark picks the partition count unless ``num_partitions`` is set.
    """
    latest = latest_write_per_column_set(events)
    by_row = (
        latest.repartition(num_partitions, *ROW_KEY)
        if num_partitions
        else latest.repartition(*ROW_KEY)
    )
    cells = filter_since_last_delete(latest_write_per_cell(explode_cell_writes(by_row)))
    return cells.where("text is not null").select(*CELL_KEY, "text")
