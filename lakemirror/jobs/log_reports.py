"""Operational reports on the ingested change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame

from lakemirror.model import DeleteMode, StartMode
from lakemirror.operators import (
    arrivals,
    key_moves,
    monitoring,
    row_history,
    schema_changes,
    value_audits,
)
from lakemirror.operators.catalog import primary_keys
from lakemirror.operators.events import (
    ALL_OPS,
    BOTH_IMAGES,
    CHANGE_OPS,
    CREATE,
    DELETE,
    KEY_IMAGE,
    NO_IMAGES,
    WRITE_OPS,
    row_events,
)
from lakemirror.operators.keys import keyed_events
from lakemirror.operators.routing import Tables, applied_ops, is_listed, table_events

MAX_IDLE_TIME = timedelta(hours=3)


class LandedLog(Protocol):
    """Report inputs: change log messages, the source column catalog and the configured tables."""

    def messages(self) -> DataFrame: ...

    def columns(self) -> DataFrame: ...

    def listed(self) -> Tables: ...


class LogReports:
    """Reports on ``log``. Each report loads only the inputs it needs."""

    def __init__(self, log: LandedLog) -> None:
        self._log = log

    def positions(self) -> DataFrame:
        """Return the latest log position of each configured table."""
        return monitoring.table_positions(self._all_changes(), self._log.listed())

    def silences(self, max_idle_time: timedelta = MAX_IDLE_TIME) -> DataFrame:
        """Return periods longer than ``max_idle_time`` with no changes to a configured table."""
        return monitoring.silences(
            self._all_changes(), self._log.listed(), max_idle_time
        )

    def lag(self) -> DataFrame:
        """Return daily replication lag percentiles for each configured table."""
        return monitoring.daily_lag(self._listed_changes())

    def changed_keys(self) -> DataFrame:
        """Estimate daily and cumulative counts of distinct changed keys per configured table."""
        return monitoring.changed_keys(self._listed_changes())

    def hot_keys(self, top_n: int = 10) -> DataFrame:
        """Return the most frequently changed keys of each configured table."""
        return monitoring.hottest_keys(self._keyed(CHANGE_OPS), top_n)

    def late_arrivals(self) -> DataFrame:
        """Return messages that arrived after a newer change to the same row."""
        return arrivals.late_arrivals(self._log.messages())

    def lost_changes(self) -> DataFrame:
        """Return events of configured tables that indicate an earlier change is missing."""
        return row_history.lost_changes(self._keyed(ALL_OPS, BOTH_IMAGES))

    def stale_rows(self, mode: StartMode = StartMode.INCREMENTAL) -> DataFrame:
        """Count the stale rows left in each target when a sync in ``mode`` ignores deletes."""
        targets = primary_keys(self._log.columns().where(is_listed(self._log.listed())))
        return row_history.stale_rows(
            self._keyed(applied_ops(mode, DeleteMode.APPLY)), targets
        )

    def key_changes(self) -> DataFrame:
        """Return every primary key change, resolved to the row's final key."""
        events = keyed_events(
            self._log.messages(), self._log.columns(), [CREATE, DELETE]
        )
        return key_moves.resolve_key_chains(key_moves.find_key_changes(events))

    def conversion_failures(self) -> DataFrame:
        """Return columns with values that cannot be converted to the target type."""
        events = row_events(self._log.messages())
        return value_audits.conversion_failures(events, self._log.columns())

    def time_forms(self) -> DataFrame:
        """Return the formats observed in each date/time column."""
        return value_audits.time_forms(row_events(self._log.messages()))

    def unknown_columns(self) -> DataFrame:
        """Return columns that appear in row events but would be missing from the target schema."""
        messages = self._log.messages()
        writes = row_events(messages, WRITE_OPS)
        additions = schema_changes.logged_additions(messages)
        return value_audits.unknown_columns(writes, self._log.columns(), additions)

    def unapplied_changes(self) -> DataFrame:
        """Return source column drops, renames and type changes, which targets do not apply."""
        return schema_changes.unapplied_changes(
            self._log.messages(), self._log.columns()
        )

    def _all_changes(self) -> DataFrame:
        return row_events(self._log.messages(), CHANGE_OPS, NO_IMAGES)

    def _listed_changes(self) -> DataFrame:
        return table_events(
            self._log.messages(), self._log.listed(), CHANGE_OPS, NO_IMAGES
        )

    def _keyed(
        self, ops: Sequence[str], images: Sequence[str] = KEY_IMAGE
    ) -> DataFrame:
        log = self._log
        return keyed_events(log.messages(), log.columns(), ops, log.listed(), images)


REPORT_NAMES = tuple(
    name
    for name, member in vars(LogReports).items()
    if callable(member) and name[0] != "_"
)
