"""High-level API for running one source server's sync and maintenance jobs by table name."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import side_by_side
from lakemirror.functions.names import table_folder
from lakemirror.jobs import sync, validation, widening
from lakemirror.jobs.log_reports import LogReports
from lakemirror.model import LOG_START, Position, StartMode, TableName
from lakemirror.operators.monitoring import log_end_position
from lakemirror.settings import Settings
from lakemirror.sinks.published import PublishedViews
from lakemirror.sinks.target import TargetOptions
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.sinks.warehouse import Warehouse
from lakemirror.sources.change_log import read_messages, stream_messages
from lakemirror.streaming.database_sync import DatabaseMirror
from lakemirror.streaming.monitors import StreamMonitors
from lakemirror.streaming.true_mirror import TrueMirror

LATEST = "latest"


class Mirror:
    """Coordinates the source, change log and warehouse configured in ``settings``."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.source = settings.source.open(spark)
        self.warehouse = Warehouse(spark, settings.warehouse)
        self.databases = DatabaseMirror(spark, f"{settings.warehouse}/databases")
        self.exact = TrueMirror(spark, f"{settings.warehouse}/exact")
        self.monitors = StreamMonitors(spark, f"{settings.warehouse}/monitoring")
        self._options = TargetOptions(
            settings.deletes, keys=settings.keys, zone=settings.time_zone
        )

    def create_targets(self, drop: bool = False) -> dict[TableName, str]:
        """Create an empty target per configured table; replace existing ones only if ``drop``."""
        columns, tables = self.columns(), self.listed()
        statuses = sync.create_targets(
            columns, tables, self.warehouse, self._options, drop
        )
        self._publish()
        return statuses

    def load(self, table: TableName) -> sync.LoadReport:
        """Recreate a target from the snapshot reads and changes in the log."""
        report = sync.initial_load(
            self._stream(),
            self.columns(),
            table,
            self.warehouse,
            self.settings.stream_run(f"load/{table_folder(table)}", once=True),
            source_rows=self.source.count(table),
            options=self._options,
        )
        self._publish()
        return report

    def copy(self, table: TableName, cutover: Position = LOG_START) -> sync.LoadReport:
        """Recreate a target from a source snapshot, then apply the log from ``cutover``."""
        target = sync.recreate_target(
            self.columns(), table, self.warehouse, self._options
        )
        source_rows = self.source.count(table)
        sync.load_snapshot(target, self.source.snapshot(target.schema), cutover)
        report = sync.LoadReport(source_rows, target.read().count())
        # Catch up separately, as the shared job's checkpoint may already be past the cutover.
        sync.create_standalone_sync(self.warehouse, [target.schema]).apply(
            self.messages()
        )
        self._publish()
        return report

    def sync_tables(
        self,
        *,
        once: bool = False,
        mode: StartMode = StartMode.INCREMENTAL,
        start: Position | Literal["latest"] = LOG_START,
        newcomers: Collection[TableName] = (),
    ) -> None:
        """Sync the configured tables. ``start`` applies only to targets that don't exist yet."""
        position = log_end_position(self.messages()) if start == LATEST else start
        sync.sync_tables(
            self._stream(),
            self.columns(),
            self.listed(),
            self.warehouse,
            self.settings.stream_run(sync.SHARED_JOB, once),
            mode=mode,
            newcomers=newcomers,
            options=self._options._replace(start=position),
            publish_in=self.settings.publish_in,
        )

    def sync_databases(self, *, once: bool = False) -> None:
        """Sync every table with a primary key in the configured databases."""
        self.databases.start(self.columns(), self.settings.databases)
        run = self.settings.stream_run("databases", once)
        run.for_each_batch(self._stream(), self.databases.apply)

    def sync_exactly(self, *, once: bool = False) -> None:
        """Replicate every keyed table, including deletes, truncations, drops and renames."""
        self.exact.create(self.columns())
        self.settings.stream_run("exact", once).for_each_batch(
            self._stream(), self.exact.apply
        )

    def monitor(self, *, once: bool = False) -> None:
        """Run the monitoring streams: progress counts, event log and its alerts, and lag alerts."""
        stream, tables = self._stream(), self.listed()
        lag_threshold = timedelta(seconds=self.settings.slow_after_seconds)
        jobs = {
            "progress": partial(self.monitors.track_progress, stream),
            "event_log": partial(self.monitors.log_events, stream, tables),
            "lag": partial(self.monitors.watch_lag, stream, tables, lag_threshold),
        }
        runs = {
            name: self.settings.stream_run(f"monitoring/{name}", once) for name in jobs
        }

        def stop_all() -> None:
            for run in runs.values():
                run.stop(self.spark)

        with side_by_side(self.spark, on_error=stop_all) as submit:
            for name, job in jobs.items():
                submit(partial(job, runs[name]))

    def report(self, name: str) -> dict[str, str | int]:
        """Write a report on the landed log as a new version of its table under ``reports/``."""
        table = VersionedTable(self.spark, f"{self.warehouse.location}/reports/{name}")
        table.overwrite(getattr(LogReports(self), name)())
        return {"location": table.location, "rows": table.read().count()}

    def validate(self, table: TableName) -> dict[str, int]:
        """Compare a target with its source, store the results and return summary counts."""
        target = self.warehouse.target(table)
        location = f"{self.warehouse.location}/validation/{table_folder(table)}"
        source = self.source.snapshot(target.schema)
        return validation.summary(
            validation.validate(target, source, location, self.messages())
        )

    def repair(self, table: TableName) -> dict[str, int]:
        """Reconcile a target with its source and return insert, update and delete counts."""
        target = self.warehouse.target(table)
        counts = validation.repair(target, self.source.snapshot(target.schema))
        self._publish()
        return counts

    def widen(self, table: TableName) -> dict[str, str]:
        """Widen and backfill the target columns that lost values, and return their new types."""
        widened = widening.widen_columns(self.warehouse.target(table), self.messages())
        self._publish()
        return {name: new_type for name, _, new_type in widened}

    def compact(self, table: TableName, keep_versions: int = 30) -> list[str]:
        """Compact a target's files and return the folders referenced only by older versions."""
        target_table = self.warehouse.target(table).table
        target_table.compact()
        self._publish()
        return target_table.unused_folders(keep_versions)

    def messages(self) -> DataFrame:
        """Read the change log messages that have landed so far."""
        return read_messages(self.spark, self.settings.change_log)

    def columns(self) -> DataFrame:
        """Return the source's column catalog."""
        return self.source.catalog()

    def listed(self) -> Sequence[TableName]:
        """Return the tables configured for syncing."""
        return self.settings.tables

    def _publish(self) -> None:
        """Refresh the targets' published views with new commits, if ``publish_in`` is set."""
        if self.settings.publish_in:
            targets = {table: self.warehouse.target(table) for table in self.listed()}
            existing = {
                table: tgt for table, tgt in targets.items() if tgt.table.log.exists()
            }
            PublishedViews(self.spark, self.settings.publish_in, existing).refresh()

    def _stream(self) -> DataFrame:
        return stream_messages(self.spark, self.settings.change_log)
