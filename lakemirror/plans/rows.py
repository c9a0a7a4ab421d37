"""Row-level change log plans: current state, version history and change tracking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakemirror.functions.date_math import millis_of
from lakemirror.jobs.log_outputs import store_daily_changes
from lakemirror.jobs.log_reports import LogReports
from lakemirror.model import DeleteMode
from lakemirror.operators import row_history
from lakemirror.operators.cells import replay_events
from lakemirror.operators.events import (
    ALL_OPS,
    BOTH_IMAGES,
    CHANGE_OPS,
    UPDATE,
    WRITE_OPS,
)
from lakemirror.operators.keys import ROW_KEY, keyed_events, target_events
from lakemirror.operators.portions import target_partition_count
from lakemirror.operators.row_state import RowLayout, current_rows
from lakemirror.plans.inputs import STOCK_ITEM, WALLET, InputTables, schema_from_ddl
from lakemirror.session import new_work_folder

_RESTORE_TIMESTAMP = datetime(2024, 1, 1)
_TXN_STATUS = schema_from_ddl(
    "pay.txn", "txn_id bigint", "status string, amount double"
)


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per table and primary key, regardless of arrival order."""
    inputs = InputTables(spark, data_dir)
    return row_history.latest_changes(
        keyed_events(inputs.messages(), inputs.columns(), ALL_OPS)
    )


def sparse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current stock rows from partial images containing only the columns each change set."""
    events = target_events(
        InputTables(spark, data_dir).messages(), STOCK_ITEM, WRITE_OPS
    )
    return current_rows(events, RowLayout(STOCK_ITEM))


def flag_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's last known values, with a soft-delete flag for source deletes."""
    events = target_events(InputTables(spark, data_dir).messages(), WALLET, ALL_OPS)
    return current_rows(events, RowLayout(WALLET, DeleteMode.FLAG)).drop("update_time")


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each payment's status and amount, with validity intervals."""
    events = target_events(
        InputTables(spark, data_dir).messages(), _TXN_STATUS, CHANGE_OPS
    )
    return row_history.row_versions(events, _TXN_STATUS)


def restore_to_point_in_time(
    spark: SparkSession, data_dir: str, moment: datetime = _RESTORE_TIMESTAMP
) -> DataFrame:
    """Replay the change log to restore the cell values of all synced tables as of ``moment``."""
    inputs = InputTables(spark, data_dir)
    messages = inputs.messages()
    events = keyed_events(messages, inputs.columns(), ALL_OPS, inputs.listed())
    events_to_replay = events.where(col("commit_ms") <= millis_of(moment))
    return replay_events(
        events_to_replay, target_partition_count(messages)
    ).withColumnRenamed("text", "value_text")


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one net change per row and day for downstream loads."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "daily-changes")
    return store_daily_changes(
        inputs.messages(), inputs.columns(), inputs.listed(), work_dir
    ).read()


def changed_columns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each update, with the row key and the old and new values."""
    inputs = InputTables(spark, data_dir)
    updates = keyed_events(
        inputs.messages(), inputs.columns(), [UPDATE], inputs.listed(), BOTH_IMAGES
    )
    return row_history.changed_columns(updates).select(
        "msg_id",
        "column_name",
        *ROW_KEY,
        "commit_ms",
        "old_known",
        "old_text",
        "new_text",
    )


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change to the row's final key."""
    return LogReports(InputTables(spark, data_dir)).key_changes()
