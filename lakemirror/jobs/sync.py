"""Sync entry points: create targets, run initial loads and apply ongoing changes.

``columns`` is the source column catalog returned by :mod:`lakemirror.sources.catalog`, and
``messages`` is the raw change log as a streaming DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakemirror.frames import side_by_side
from lakemirror.model import (
    LOG_START,
    UPDATE_TIME_COLUMN,
    BatchId,
    Position,
    StartMode,
    TableName,
    TargetSchema,
    format_update_time,
)
from lakemirror.operators.catalog import target_schemas
from lakemirror.operators.snapshots import snapshot_schema
from lakemirror.sinks.published import PublishedViews
from lakemirror.sinks.target import DEFAULT_OPTIONS, Target, TargetOptions
from lakemirror.sinks.warehouse import Warehouse
from lakemirror.sources.jdbc import SourceDatabase
from lakemirror.streaming.runner import StreamRunner
from lakemirror.streaming.table_sync import TableSync

_log = logging.getLogger(__name__)

CREATED = "created"
NO_KEY = "no_key"
NOT_FOUND = "not_found"
SHARED_JOB = "sync"


class LoadReport(NamedTuple):
    """Row counts for the source (``None`` if not counted) and the loaded snapshot."""

    source_rows: int | None
    snapshot_rows: int

    @property
    def complete(self) -> bool:
        return self.source_rows is not None and self.snapshot_rows >= self.source_rows


def create_targets(
    columns: DataFrame,
    tables: Collection[TableName],
    warehouse: Warehouse,
    options: TargetOptions = DEFAULT_OPTIONS,
    drop: bool = False,
) -> dict[TableName, str]:
    """Create a target for each of ``tables`` and return the status per table.

    With ``drop``, existing targets are recreated empty. Tables that are missing or have no primary
    key are reported and skipped.
    """
    statuses = dict.fromkeys(tables, NOT_FOUND)
    with side_by_side(warehouse.spark) as submit:
        for schema in target_schemas(columns, tables):
            statuses[schema.table] = CREATED if schema.key else NO_KEY
            if schema.key:
                submit(
                    partial(
                        warehouse.target(schema.table).create, schema, options, drop
                    )
                )
    for table, status in statuses.items():
        if status != CREATED:
            _log.warning("%s gets no target: %s", table, status)
    return statuses


def recreate_target(
    columns: DataFrame, table: TableName, warehouse: Warehouse, options: TargetOptions
) -> Target:
    """Drop and recreate a target. The source ``table`` must exist and have a primary key."""
    status = create_targets(columns, [table], warehouse, options, drop=True)[table]
    if status != CREATED:
        raise ValueError(f"cannot load {table}: {status}")
    return warehouse.target(table)


def sync_tables(
    messages: DataFrame,
    columns: DataFrame,
    tables: Collection[TableName],
    warehouse: Warehouse,
    runner: StreamRunner,
    *,
    mode: StartMode = StartMode.INCREMENTAL,
    newcomers: Collection[TableName] = (),
    options: TargetOptions = DEFAULT_OPTIONS,
    stamp: datetime | None = None,
    publish_in: str | None = None,
) -> dict[TableName, Target]:
    """Sync ``tables`` in a single streaming query, creating any missing targets.

    ``newcomers`` are tables whose snapshot is still in progress: their snapshot reads are applied
    even in incremental mode. With ``publish_in``, every target is exposed as a view in that SQL
    database.
    """
    statuses = create_targets(columns, tables, warehouse, options)
    targets = {
        table: warehouse.target(table)
        for table in statuses
        if statuses[table] == CREATED
    }
    snapshot_tables = tables if mode == StartMode.INITIAL else newcomers
    skipped_tables = statuses.keys() - targets.keys()
    sync = TableSync(
        targets,
        warehouse.set_aside(SHARED_JOB),
        snapshot_tables,
        skipped_tables,
        stamp=stamp,
    )
    if publish_in is None:
        runner.for_each_batch(messages, sync.apply)
        return targets
    views = PublishedViews(warehouse.spark, publish_in, targets)

    def apply_and_publish(batch_df: DataFrame, batch_id: BatchId) -> None:
        sync.apply(batch_df, batch_id)
        views.refresh()

    views.refresh()
    runner.for_each_batch(messages, apply_and_publish)
    return targets


def create_standalone_sync(
    warehouse: Warehouse,
    schemas: Collection[TargetSchema],
    mode: StartMode = StartMode.INCREMENTAL,
    options: TargetOptions = DEFAULT_OPTIONS,
    stamp: datetime | None = None,
) -> TableSync:
    """Build a sync that runs independently of the shared job, creating any missing targets."""
    targets = {
        schema.table: warehouse.target(schema.table).create(schema, options)
        for schema in schemas
    }
    quarantine = warehouse.set_aside("-".join(table.route for table in targets))
    snapshot_tables = targets.keys() if mode == StartMode.INITIAL else ()
    return TableSync(targets, quarantine, snapshot_tables, shared=False, stamp=stamp)


def initial_load(
    messages: DataFrame,
    columns: DataFrame,
    table: TableName,
    warehouse: Warehouse,
    runner: StreamRunner,
    *,
    source_rows: int | None = None,
    resume: bool = False,
    options: TargetOptions = DEFAULT_OPTIONS,
    stamp: datetime | None = None,
) -> LoadReport:
    """Recreate one target, apply all available snapshot reads and changes to it, and stop.

    Other targets are unaffected, so this is also how to add a table to a running sync. Each commit
    records progress, which can be read from the target during the load. With ``resume``, a
    previously started load continues with the unprocessed messages.
    """
    target = warehouse.target(table)
    if not resume or target.load_progress is None:
        recreate_target(columns, table, warehouse, options).begin_load(source_rows)
    sync = create_standalone_sync(
        warehouse, [target.schema], StartMode.INITIAL, options, stamp
    )
    # A recreated target must replay the full log, so each load uses its own checkpoint.
    checkpoint = f"{runner.checkpoint}/load-{target.table.commit().created_in}"
    one_shot_runner = replace(runner, checkpoint=checkpoint, interval=None)
    one_shot_runner.for_each_batch(messages, replace(sync, is_load=True).apply)
    report = LoadReport(
        target.load_progress.source_rows, target.load_progress.snapshot_rows
    )
    _log.info("%s loaded: %s, complete: %s", table, report, report.complete)
    return report


def load_snapshot(
    target: Target,
    source: DataFrame,
    snapshot_position: Position = LOG_START,
    stamp: datetime | None = None,
) -> None:
    """Load a full source snapshot as the target's first version, unless it is already loaded.

    ``snapshot_position`` is the log position at snapshot time; syncs apply the log from there.
    """
    if target.is_loaded:
        return
    layout = target.layout
    snapshot_df = layout.from_source(source, layout.schema.base)
    target.load(
        snapshot_df.withColumn(
            UPDATE_TIME_COLUMN, lit(format_update_time(stamp, layout.zone))
        ),
        snapshot_position,
    )


def copy_table(
    database: SourceDatabase,
    source_table: str,
    key: str,
    table: TableName,
    warehouse: Warehouse,
    *,
    types: Mapping[str, str] | None = None,
    snapshot_position: Position = LOG_START,
    options: TargetOptions = DEFAULT_OPTIONS,
    stamp: datetime | None = None,
) -> Target:
    """Recreate the target of ``table`` from ``source_table``, reading ``key`` ranges in parallel.

    The schema comes from the database; ``types`` overrides the types of individual columns.
    """
    source = database.read_in_ranges(source_table, key)
    schema = snapshot_schema(source, table, [key.strip('`"').lower()], types)
    target = warehouse.target(table).create(schema, options, drop=True)
    load_snapshot(target, source, snapshot_position, stamp)
    return target
