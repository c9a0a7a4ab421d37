"""Widen target column types and backfill values that were lost to failed conversions."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from lakemirror.frames import collect_bounded, side_by_side
from lakemirror.functions.conversion import (
    WIDE_INTEGER,
    is_unconvertible_sql,
    column_type_sql,
)
from lakemirror.functions.sql_text import identifier, is_in_sql, literal
from lakemirror.jobs.sync_reports import FAILED_CONVERSION, lost_values
from lakemirror.model import MAX_COLUMNS
from lakemirror.operators.events import WRITE_OPS, log_order
from lakemirror.operators.key_filter import MAYBE, filter_by_keys
from lakemirror.operators.keys import target_events
from lakemirror.operators.row_state import KEY
from lakemirror.session import checkpoint_df
from lakemirror.sinks.target import Target

_log = logging.getLogger(__name__)

# Candidate types in order of preference, mapped to the report column that holds their values.
_WIDER_TYPES = {
    "bigint": "whole_value",
    WIDE_INTEGER: "whole_value",
    "double": "double_value",
    "string": "text_value",
}
_VALUE_TYPES = {
    "whole_value": WIDE_INTEGER,
    "double_value": "double",
    "text_value": "string",
}
WIDENED_CELL_SCHEMA = (
    "db string, tbl string, row_key string, column_name string, old_type string, new_type string,"
    f" {', '.join(map(' '.join, _VALUE_TYPES.items()))}, restored boolean"
)


class Widening(NamedTuple):
    column_name: str
    old_type: str
    new_type: str


def widen_columns(target: Target, messages: DataFrame) -> list[Widening]:
    """Widen each column where a current value failed conversion, and backfill it from the log.

    Each column gets the first candidate type that fits all its current raw values. The change is
    committed atomically and the new types are permanent. Stop the target's sync first.
    """
    failed_df = (
        lost_values(target)
        .where(col("loss") == FAILED_CONVERSION)
        .select("column_name")
    )
    failed_columns = [
        name
        for (name,) in collect_bounded(failed_df.distinct(), MAX_COLUMNS, "columns")
    ]
    if not failed_columns:
        return []
    raw_values_df = checkpoint_df(_source_texts(target, messages, failed_columns))
    old_type = column_type_sql("column_name", target.schema.columns)
    candidate_types = map(literal, _WIDER_TYPES)
    type_exprs = (
        f"if(bool_or({is_unconvertible_sql('text', data_type)}), null, {data_type})"
        for data_type in candidate_types
    )
    column_types_df = (
        raw_values_df.selectExpr("*", f"{old_type} as old_type")
        .groupBy("column_name", "old_type")
        .agg(
            expr(f"coalesce({', '.join(type_exprs)}) as new_type"),
            expr(f"bool_or({is_unconvertible_sql('text', 'old_type')}) as has_lost"),
        )
    )
    type_changes = collect_bounded(
        column_types_df.where("has_lost").drop("has_lost"), MAX_COLUMNS, "columns"
    )
    widenings = sorted(Widening(*row) for row in type_changes)
    if widenings:
        _log.info("widening %s: %s", target.schema.table, widenings)
        value_map = expr(
            "map_from_entries(collect_list(struct(column_name, text))) as texts"
        )
        target.retype(
            {name: new_type for name, _, new_type in widenings},
            raw_values_df.groupBy(KEY).agg(value_map),
        )
    return widenings


def widen_targets(
    targets: Collection[Target], messages: DataFrame
) -> dict[Target, list[Widening]]:
    """Run :func:`widen_columns` concurrently and return the widenings for each changed target."""
    widenings = {}

    def widen(target: Target) -> None:
        widenings[target] = widen_columns(target, messages)

    with side_by_side(messages.sparkSession) as submit:
        for target in targets:
            submit(partial(widen, target))
    return {target: widenings[target] for target in targets if widenings[target]}


def widened_cells(target: Target, widenings: Collection[Widening]) -> DataFrame:
    """Return the non-null cells widened by the latest commit, in ``WIDENED_CELL_SCHEMA``."""

    def cell_struct_sql(widening: Widening) -> str:
        name = identifier(widening.column_name)
        value_column = _WIDER_TYPES[widening.new_type]
        metadata_exprs = (
            f"{literal(value)} as {field}"
            for field, value in widening._asdict().items()
        )
        value_exprs = (
            f"cast({name if column == value_column else 'null'} as {data_type}) as {column}"
            for column, data_type in _VALUE_TYPES.items()
        )
        return f"if({name} is null, null, struct({', '.join([*metadata_exprs, *value_exprs])}))"

    column_names = [widening.column_name for widening in widenings]
    null_column_exprs = ", ".join(
        f"if({identifier(name)} is null, {literal(name)}, '')" for name in column_names
    )
    version = target.table.commit().version
    before_df = target.by_row_key(
        KEY, f"array({null_column_exprs}) as gaps", version=version - 1
    )
    after_df = target.by_row_key(
        KEY, f"array({', '.join(map(cell_struct_sql, widenings))}) as cells"
    )
    return (
        after_df.join(before_df.select(KEY, "gaps"), KEY)
        .selectExpr("db", "tbl", "row_key", "gaps", "inline(array_compact(cells))")
        .selectExpr("* except (gaps)", "array_contains(gaps, column_name) as restored")
    )


def _source_texts(
    target: Target, messages: DataFrame, column_names: Collection[str]
) -> DataFrame:
    """Return the raw source value (``text``) of each non-null cell in ``column_names``.

    If a cell's event is not in the log, e.g. after a bulk copy, its stored value is used. The
    target tracks which message last set each cell, so other messages are skipped before parsing.
    """
    layout = target.layout
    current_cells_df = target.deciding_cells(column_names)
    candidates_df = filter_by_keys(
        messages, current_cells_df.select("at.msg_id"), ["msg_id"], MAYBE
    )
    log_values_df = target_events(candidates_df, layout.schema, WRITE_OPS).select(
        expr(layout.image_key_sql).alias(KEY),
        log_order().alias("at"),
        explode("image").alias("column_name", "text"),
    )
    raw_values_df = (
        log_values_df.unionByName(target.lost_values.read().drop("op"))
        .where(is_in_sql("column_name", column_names))
        .groupBy(KEY, "column_name", "at")
        .agg(F.max("text").alias("logged"))
    )
    return (
        current_cells_df.join(raw_values_df, [KEY, "column_name", "at"], "left")
        .selectExpr(KEY, "column_name", "coalesce(logged, text) as text")
        .where("text is not null")
    )
