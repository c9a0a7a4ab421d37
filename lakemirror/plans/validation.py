"""Validation of sources, targets and the change log, and repair of a drifted target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakemirror.jobs.log_reports import LogReports
from lakemirror.jobs.validation import repair, validate
from lakemirror.model import TargetSchema
from lakemirror.operators import reconcile, snapshots
from lakemirror.operators.events import CREATE, READ, UPDATE
from lakemirror.operators.keys import target_events, typed_image
from lakemirror.plans.inputs import MEMBERS, DEFAULT_UPDATE_TIME, TXN, InputTables
from lakemirror.plans.sync import build_merged_replica, new_warehouse, load_replica
from lakemirror.session import new_work_folder


def source_count_and_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, key bounds and first row of the payments table as a pre-load check."""
    source_df = InputTables(spark, data_dir).table("txn_source")
    return snapshots.probe(source_df, "txn_id", ["status", "amount", "create_time"])


def snapshot_key_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Split the payments table into key ranges of roughly equal size for parallel reads."""
    return snapshots.key_ranges(
        InputTables(spark, data_dir).table("txn_source"), "txn_id", ranges
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and delivered row counts for the members snapshot and the payments sync."""
    inputs = InputTables(spark, data_dir)

    def get_event_keys(schema: TargetSchema, *ops: str) -> DataFrame:
        return target_events(inputs.messages(), schema, ops).select(
            *typed_image(schema.key)
        )

    member_keys_df = get_event_keys(MEMBERS, READ)
    payment_keys_df = get_event_keys(TXN, CREATE, UPDATE).union(
        inputs.table("txn_replica").select("txn_id")
    )
    return reconcile.compare_counts(
        {
            MEMBERS.table: (inputs.table("member_dump"), member_keys_df.distinct()),
            TXN.table: (inputs.table("txn_source"), payment_keys_df.distinct()),
        }
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that differ between source and replica, with the mismatched columns."""
    mismatches_df = reconcile.compare_rows(
        *_source_and_replica(spark, data_dir), ["txn_id"]
    )
    return mismatches_df.select("txn_id", "finding", "differing_columns")


def reconcile_key_ranges(
    spark: SparkSession, data_dir: str, width: int = 200
) -> DataFrame:
    """Compare source and replica row counts and checksums per key range to locate drift."""
    ranges = reconcile.compare_ranges(
        *_source_and_replica(spark, data_dir), "txn_id", width
    )
    return ranges.selectExpr(
        "range_start",
        "source_rows",
        "target_rows as replica_rows",
        "source_checksum",
        "target_checksum as replica_checksum",
        "matches",
    )


def sync_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the payments table, then report which rows differ from the source and why."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "validation")
    report = validate(
        build_merged_replica(inputs),
        inputs.table("txn_source"),
        work_dir,
        inputs.messages(),
    )
    return report.read().select("txn_id", "finding")


def repair_replica(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_UPDATE_TIME
) -> DataFrame:
    """Repair and return the payments replica. Only corrected rows get a new update timestamp."""
    inputs = InputTables(spark, data_dir)
    target = load_replica(inputs, new_warehouse(spark))
    repair(target, inputs.table("txn_source"), stamp)
    return target.read()


def stale_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stale target rows left by ignored deletes, for each configured table."""
    return LogReports(InputTables(spark, data_dir)).stale_rows()


def lost_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of configured tables that indicate an earlier change is missing from the log."""
    return LogReports(InputTables(spark, data_dir)).lost_changes()


def conversion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that lose values because their target type is too narrow or outdated."""
    return LogReports(InputTables(spark, data_dir)).conversion_failures()


def time_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input formats observed in each time column."""
    return LogReports(InputTables(spark, data_dir)).time_forms()


def unknown_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that appear in row events but not in any target schema."""
    return LogReports(InputTables(spark, data_dir)).unknown_columns()


def _source_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    target_types = {column.name: column.type for column in TXN.base}
    return snapshots.convert_to_target_types(
        inputs.table("txn_source"), target_types
    ), inputs.table("txn_replica")
