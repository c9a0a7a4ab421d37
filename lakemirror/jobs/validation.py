"""Validate a target against its source table and repair any drift."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from lakemirror.functions.sql_text import identifier
from lakemirror.model import (
    UPDATE_TIME_COLUMN,
    DeleteMode,
    TargetColumn,
    TargetSchema,
    format_update_time,
)
from lakemirror.operators.events import CHANGE_OPS, DELETE, log_order
from lakemirror.operators.keys import target_events, typed_image
from lakemirror.operators.reconcile import DIFFERENT, EXTRA, MISSING, compare_rows
from lakemirror.operators.row_state import IS_DELETED, KEY
from lakemirror.session import checkpoint_df
from lakemirror.sinks.target import Target
from lakemirror.sinks.versioned import VersionedTable

_log = logging.getLogger(__name__)

IGNORED_DELETE = "ignored_delete"
_REPAIR_ACTIONS = {MISSING: "inserted", DIFFERENT: "updated", EXTRA: "deleted"}
_DELETE_MARKER = "__gone"


def validate(
    target: Target, source: DataFrame, location: str, messages: DataFrame | None = None
) -> VersionedTable:
    """Write a report with one row per key that differs between target and source.

    If ``messages`` is given, a target-only row whose latest change was a delete is classified as
    ``ignored_delete`` rather than ``extra``. The report's commit records both row counts.
    """
    schema = target.schema
    findings = checkpoint_df(_compare(target, source).drop("source_row", "target_row"))
    source_count = source.count()
    unmatched_counts = _count_findings(findings, [MISSING, EXTRA])
    target_count = source_count - unmatched_counts[MISSING] + unmatched_counts[EXTRA]
    if messages is not None:
        is_ignored_delete = (col("finding") == EXTRA) & col("was_deleted")
        findings = (
            findings.join(_deleted_keys(messages, schema), schema.key_names, "left")
            .withColumn(
                "finding",
                when(is_ignored_delete, IGNORED_DELETE).otherwise(col("finding")),
            )
            .drop("was_deleted")
        )
    counts = {"source_rows": source_count, "target_rows": target_count}
    _log.info("validating %s: %s", schema.table, counts)
    report = VersionedTable(source.sparkSession, location)
    report.overwrite(findings, report=counts)
    return report


def summary(report: VersionedTable) -> dict[str, int]:
    """Return the source and target row counts and the number of keys per finding type."""
    return report.commit().report | _count_findings(
        report.read(), [*_REPAIR_ACTIONS, IGNORED_DELETE]
    )


def has_drift(counts: Mapping[str, int]) -> bool:
    """Return whether a :func:`summary` has findings other than intentionally ignored deletes."""
    return any(counts[finding] for finding in _REPAIR_ACTIONS)


def repair(
    target: Target, source: DataFrame, stamp: datetime | None = None
) -> dict[str, int]:
    """Reconcile the target with ``source`` in a single commit that writes only mismatched rows.

    Stop the target's sync first, and read ``source`` after the last applied change.
    Returns the number of rows inserted, updated and deleted.
    """
    findings = checkpoint_df(_compare(target, source))
    counts = {
        _REPAIR_ACTIONS[finding]: count
        for finding, count in _count_findings(findings, _REPAIR_ACTIONS).items()
    }
    _log.info("repairing %s: %s", target.schema.table, counts)
    if any(counts.values()):
        corrections_df = _build_corrections(findings, target.schema)
        timestamped_df = corrections_df.withColumn(
            UPDATE_TIME_COLUMN, lit(format_update_time(stamp, target.options.zone))
        )
        target.correct(timestamped_df, _DELETE_MARKER, counts)
    return counts


def _build_corrections(findings: DataFrame, schema: TargetSchema) -> DataFrame:
    """Build a correction per finding from the source row, preserving target-only columns."""
    source_columns = set(findings.schema["source_row"].dataType.names)

    def value_sql(column: TargetColumn) -> str:
        if column.is_key:
            return identifier(column.name)
        side = "source_row" if column.name in source_columns else "target_row"
        return f"{side}.{identifier(column.name)}"

    key_expr = f"coalesce(target_row.{KEY}, source_row.{KEY}) as {KEY}"
    return findings.selectExpr(
        *map(value_sql, schema.columns),
        key_expr,
        f"finding = '{EXTRA}' as {_DELETE_MARKER}",
    )


def _count_findings(
    findings: DataFrame, finding_types: Iterable[str]
) -> dict[str, int]:
    count_exprs = (
        f"count_if(finding = '{finding}') as {finding}" for finding in finding_types
    )
    return findings.selectExpr(*count_exprs).first().asDict()


def _compare(target: Target, source: DataFrame) -> DataFrame:
    """Compare source and target on their common columns, excluding the update timestamp."""
    schema = target.schema
    converted_df = target.layout.from_source(source, [*schema.base, *schema.added])
    return compare_rows(
        converted_df, _active_rows(target), schema.key_names, ignore=[KEY]
    )


def _active_rows(target: Target) -> DataFrame:
    df = target.read_keyed()
    return (
        df.where(f"not {IS_DELETED}")
        if target.options.deletes == DeleteMode.FLAG
        else df
    )


def _deleted_keys(messages: DataFrame, schema: TargetSchema) -> DataFrame:
    """Return the keys whose latest change in log order is a delete."""
    return (
        target_events(messages, schema, CHANGE_OPS)
        .groupBy(*typed_image(schema.key))
        .agg((max_by("op", log_order()) == DELETE).alias("was_deleted"))
        .where("was_deleted")
    )
