"""Stream monitoring plans: progress, replication lag, idle tables, hot keys and volume anomalies."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemirror.jobs.log_reports import MAX_IDLE_TIME, LogReports
from lakemirror.operators.events import CHANGE_OPS, TABLE
from lakemirror.operators.routing import table_events
from lakemirror.operators.volume_baseline import volume_alerts
from lakemirror.plans.inputs import InputTables, catch_up_run
from lakemirror.session import new_work_folder
from lakemirror.streaming.monitors import StreamMonitors

_LAG_ALERT_THRESHOLD = timedelta(minutes=3)
# Training start, monitoring start and monitoring end for the volume baseline.
_VOLUME_PERIODS = (datetime(2023, 12, 25), datetime(2024, 1, 5), datetime(2024, 1, 8))


def load_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's running message counts per table and operation, with table totals."""
    stream = InputTables(spark, data_dir).message_stream()
    work_dir = new_work_folder(spark, "progress")
    monitors = StreamMonitors(spark, work_dir)
    monitors.track_progress(stream, catch_up_run(work_dir))
    table_total = (
        F.sum("messages").over(Window.partitionBy(*TABLE)).alias("table_messages")
    )
    return monitors.progress.read().select(
        *TABLE, "op", "messages", table_total, "last_commit_ms"
    )


def sync_event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applied, ignored and unrecognized events per table."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "event-log")
    monitors = StreamMonitors(spark, work_dir)
    monitors.log_events(
        inputs.message_stream(), inputs.listed(), catch_up_run(work_dir)
    )
    return monitors.event_log.read()


def lag_alerts_stream(
    spark: SparkSession, data_dir: str, slow_after: timedelta = _LAG_ALERT_THRESHOLD
) -> DataFrame:
    """Report commit-to-arrival lag and alerts per synced table and hour."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "lag")
    monitors = StreamMonitors(spark, work_dir)
    monitors.watch_lag(
        inputs.message_stream(), inputs.listed(), slow_after, catch_up_run(work_dir)
    )
    return monitors.lag.read()


def sync_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synced table's latest log position and the time since its last change."""
    return LogReports(InputTables(spark, data_dir)).positions()


def silent_table_alerts(
    spark: SparkSession, data_dir: str, longest: timedelta = MAX_IDLE_TIME
) -> DataFrame:
    """Find long idle periods in synced tables, which may indicate a change capture failure."""
    return LogReports(InputTables(spark, data_dir)).silences(longest)


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late messages that would overwrite a newer change if applied in arrival order."""
    return LogReports(InputTables(spark, data_dir)).late_arrivals()


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily replication lag percentiles for each synced table."""
    return LogReports(InputTables(spark, data_dir)).lag()


def changed_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of changed keys for each synced table."""
    return LogReports(InputTables(spark, data_dir)).changed_keys()


def hot_keys(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the keys of the most frequently changed rows in each synced table."""
    return LogReports(InputTables(spark, data_dir)).hot_keys(top)


def volume_baseline_alerts(
    spark: SparkSession,
    data_dir: str,
    periods: tuple[datetime, datetime, datetime] = _VOLUME_PERIODS,
) -> DataFrame:
    """Flag hours in which a synced table's change volume is far above or below its baseline."""
    inputs = InputTables(spark, data_dir)
    return volume_alerts(
        table_events(inputs.messages(), inputs.listed(), CHANGE_OPS), *periods
    )
