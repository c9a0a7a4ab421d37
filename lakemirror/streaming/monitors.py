"""Streaming jobs that compute change log metrics and write them to tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, nvl2, when

from lakemirror.functions import ddl
from lakemirror.functions.date_math import millis_of
from lakemirror.functions.sql_text import is_in_sql, lookup_sql
from lakemirror.model import StartMode
from lakemirror.operators.events import (
    CHANGE_OPS,
    NO_IMAGES,
    SCHEMA,
    TABLE,
    all_events,
    commit_hour,
)
from lakemirror.operators.monitoring import lag_ms
from lakemirror.operators.routing import (
    UNROUTED,
    UNSUPPORTED,
    Tables,
    is_listed,
    row_action,
    table_events,
)
from lakemirror.operators.schema_changes import parse_history_record
from lakemirror.sinks.versioned import MergeOnReadSpec, VersionedTable
from lakemirror.streaming.runner import StreamRunner, append_each_batch

_DDL_ACTIONS = {
    ddl.ADD_COLUMN: "ddl_add",
    ddl.TABLE_OTHER: "ddl_other",
    ddl.NOT_TABLE: "ddl_not_table",
    ddl.UNPARSABLE: "ddl_unreadable",
}
_ALERTING_ACTIONS = (
    UNSUPPORTED,
    _DDL_ACTIONS[ddl.TABLE_OTHER],
    _DDL_ACTIONS[ddl.UNPARSABLE],
)
_ALERTS = "alerts"
_SLOW_RATIO_THRESHOLD = 0.25

_PROGRESS_KEY = (*TABLE, "op")
_EVENT_LOG_KEY = (*TABLE, "action")
_LAG_KEY = (*TABLE, "commit_hour")


class StreamMonitors:
    """Stream health metrics tables under ``location``, and the jobs that maintain them."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.progress = VersionedTable(
            spark,
            f"{location}/progress",
            folding=MergeOnReadSpec(
                _PROGRESS_KEY, lambda counts, _: _get_latest_progress(counts)
            ),
        )
        self.event_log = VersionedTable(
            spark,
            f"{location}/event_log",
            partition_by=f"if(alert, '{_ALERTS}', 'routine')",
            folding=MergeOnReadSpec(
                _EVENT_LOG_KEY, lambda counts, _: _aggregate_event_counts(counts)
            ),
        )
        self.lag = VersionedTable(
            spark,
            f"{location}/lag",
            folding=MergeOnReadSpec(
                _LAG_KEY, lambda metrics, _: _aggregate_lag_metrics(metrics)
            ),
        )

    def event_alerts(self) -> DataFrame:
        """Return the event log's alert rows, which are stored in a separate partition."""
        return self.event_log.read(partitions=[_ALERTS])

    def track_progress(self, messages: DataFrame, runner: StreamRunner) -> None:
        """Count events per table and op, and publish the running counts after each batch."""
        counts = (
            all_events(messages, NO_IMAGES)
            .fillna({"tbl": "", "op": SCHEMA})
            .groupBy(*_PROGRESS_KEY)
            .agg(
                count("*").alias("messages"), F.max("commit_ms").alias("last_commit_ms")
            )
        )
        self.progress.create(counts.schema)
        runner.for_each_batch(
            counts, lambda batch_df, _: self.progress.append(batch_df), "update"
        )

    def log_events(
        self, messages: DataFrame, tables: Tables, runner: StreamRunner
    ) -> None:
        """Count events per table and incremental sync action, and flag alerts."""

        def count_actions(batch_df: DataFrame) -> DataFrame:
            events = (
                parse_history_record(all_events(batch_df, NO_IMAGES))
                .withColumn("action", _classify_action(tables))
                .fillna({"tbl": ""})
                .selectExpr(
                    *_EVENT_LOG_KEY, "1 as messages", "received_at as last_received"
                )
            )
            return _aggregate_event_counts(events)

        append_each_batch(self.event_log, messages, count_actions, runner)

    def watch_lag(
        self,
        messages: DataFrame,
        tables: Tables,
        lag_threshold: timedelta,
        runner: StreamRunner,
    ) -> None:
        """Track lag per table and commit hour, alerting when over 25% of messages are slow.

        Late messages always count, so no watermark could finalize an hourly window. Instead of
        holding windows in streaming state, each batch appends its own metrics exactly once.
        """

        def compute_hourly_lag(batch_df: DataFrame) -> DataFrame:
            changes = table_events(batch_df, tables, CHANGE_OPS, NO_IMAGES)
            metrics = changes.select(
                *TABLE, commit_hour(), lag_ms().alias("max_lag_ms")
            )
            is_slow = f"int(max_lag_ms > {millis_of(lag_threshold)}) as slow_messages"
            return _aggregate_lag_metrics(
                metrics.selectExpr("*", "1 as messages", is_slow)
            )

        append_each_batch(self.lag, messages, compute_hourly_lag, runner)


def _classify_action(tables: Tables) -> Column:
    ddl_action = expr(lookup_sql(ddl.classify_ddl_sql("ddl"), _DDL_ACTIONS))
    routed_action = nvl2("op", row_action(StartMode.INCREMENTAL), ddl_action)
    return when(is_listed(tables), routed_action).otherwise(UNROUTED)


def _aggregate_lag_metrics(metrics: DataFrame) -> DataFrame:
    return (
        metrics.groupBy(*_LAG_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("slow_messages").alias("slow_messages"),
            F.max("max_lag_ms").alias("max_lag_ms"),
        )
        .withColumn(
            "alert", expr(f"slow_messages > {_SLOW_RATIO_THRESHOLD} * messages")
        )
    )


def _aggregate_event_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy(*_EVENT_LOG_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            F.max("last_received").alias("last_received"),
        )
        .withColumn("alert", expr(is_in_sql("action", _ALERTING_ACTIONS)))
    )


def _get_latest_progress(counts: DataFrame) -> DataFrame:
    """Return the latest running counts for each key.

    The counts increase monotonically, so the maximum is the latest and replays are idempotent.
    """
    aggs = (F.max(name).alias(name) for name in ("messages", "last_commit_ms"))
    return counts.groupBy(*_PROGRESS_KEY).agg(*aggs)
