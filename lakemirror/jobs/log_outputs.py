"""Jobs that write change log outputs: quarantine, fan-out, daily net changes and compaction."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from lakemirror.frames import repartition_if_small
from lakemirror.functions.names import folder_name, folder_name_sql
from lakemirror.model import TableName
from lakemirror.operators.compaction import select_retained_messages
from lakemirror.operators.events import (
    CHANGE_OPS,
    KEY_IMAGE,
    NO_IMAGES,
    TABLE,
    all_events,
    commit_day,
    parse_messages,
)
from lakemirror.operators.keys import keyed_events, with_catalog_key
from lakemirror.operators.routing import Tables, is_listed, rejection_reason
from lakemirror.operators.row_history import net_changes_by_day
from lakemirror.sinks.commits import Commit
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.sources.change_log import MESSAGE_COLUMNS

# Above this many tables, a shuffle is cheaper than writing a small file per table per task.
_MAX_FILES_PER_TASK = 32


def quarantine(
    messages: DataFrame, columns: DataFrame, tables: Tables, location: str
) -> VersionedTable:
    """Write the raw messages that a sync of ``tables`` would reject, with the rejection reason."""
    rejected_df = (
        with_catalog_key(parse_messages(messages, KEY_IMAGE), columns, tables)
        .select(
            *MESSAGE_COLUMNS,
            rejection_reason(is_listed(tables)).alias("reason"),
            *TABLE,
        )
        .where("reason is not null")
    )
    table = VersionedTable(messages.sparkSession, location)
    table.overwrite(rejected_df)
    return table


def fan_out(messages: DataFrame, tables: Tables, location: str) -> VersionedTable:
    """Write the events of ``tables`` in a single pass, partitioned by table."""
    table = VersionedTable(
        messages.sparkSession, location, folder_name_sql("concat(db, '-', tbl)")
    )
    events = _raw_events(messages).where(is_listed(tables))
    should_rebalance = (
        isinstance(tables, DataFrame) or len(tables) > _MAX_FILES_PER_TASK
    )
    table.overwrite(events, rebalance=should_rebalance)
    return table


def read_route(routes: VersionedTable, table: TableName) -> DataFrame:
    """Read one table's events from the :func:`fan_out` output, pruning all other partitions."""
    events = routes.read(partitions=[folder_name(f"{table.db}-{table.tbl}")])
    return events.where(is_listed([table]))


def store_unrouted(
    messages: DataFrame, tables: Tables, location: str
) -> VersionedTable:
    """Write the raw events that do not belong to any of ``tables``."""
    table = VersionedTable(messages.sparkSession, location)
    table.overwrite(_raw_events(messages).where(~is_listed(tables)))
    return table


def store_daily_changes(
    messages: DataFrame,
    columns: DataFrame,
    tables: Tables,
    location: str,
    days: Collection[date] | None = None,
) -> VersionedTable:
    """Write each row's daily net change, partitioned by day (``yyyy-MM-dd``).

    By default only new partitions are written, so a late event never overwrites an existing day.
    Pass ``days`` to overwrite only those partitions; ``messages`` must then be the full log.
    """
    table = VersionedTable(messages.sparkSession, location, "string(commit_day)")
    day_col = commit_day().cast("string")
    if days is None:
        day_filter = ~day_col.isin(
            list(table.commit().holders()) if table.log.exists() else []
        )
    else:
        day_filter = day_col.isin([day.isoformat() for day in days])
    events = keyed_events(messages, columns, CHANGE_OPS, tables).where(day_filter)
    table.overwrite(net_changes_by_day(events), keep_other_partitions=True)
    return table


def compact_log(log: VersionedTable, columns: DataFrame) -> Commit:
    """Commit a new version of ``log`` containing only the messages needed to rebuild its rows."""
    messages = log.read().select(*MESSAGE_COLUMNS)
    retained_df = select_retained_messages(
        repartition_if_small(messages, "msg_id"), columns
    )
    return log.overwrite(messages.join(retained_df, "msg_id"))


def _raw_events(messages: DataFrame) -> DataFrame:
    return all_events(messages, images=NO_IMAGES).select(
        *MESSAGE_COLUMNS, "kind", *TABLE
    )
