"""Publish targets as views in the session catalog so they can be queried by name in Spark SQL."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import SparkSession

from lakemirror.frames import side_by_side
from lakemirror.functions.sql_text import identifier, literal
from lakemirror.model import UPDATE_TIME_COLUMN, DeleteMode, TableName
from lakemirror.operators.row_state import DELETED_MS, IS_DELETED
from lakemirror.sinks.target import Target

_log = logging.getLogger(__name__)

NAME_COLLIDES = "name_collides"
NAME_NOT_ALLOWED = "name_not_allowed"


def find_unpublishable_tables(tables: Collection[TableName]) -> dict[TableName, str]:
    """Map each table that cannot be published as ``db_tbl`` to the reason."""
    name_counts = Counter(table.route for table in tables)
    reasons = {}
    for table in tables:
        if name_counts[table.route] > 1:
            reasons[table] = NAME_COLLIDES
        elif not re.fullmatch(r"\w+", table.route, re.ASCII):
            reasons[table] = NAME_NOT_ALLOWED
    return reasons


class PublishedViews:
    """Publishes ``targets`` as persistent ``database.db_tbl`` views with the catalog's column comments.

    Each view is plain SQL over the files of one commit, so publishing copies no data and queries
    see a consistent snapshot. Tables returned by :func:`find_unpublishable_tables` are logged and
    skipped.
    """

    def __init__(
        self, spark: SparkSession, database: str, targets: Mapping[TableName, Target]
    ) -> None:
        self._spark = spark
        self._database = identifier(database)
        self.left_out = find_unpublishable_tables(targets)
        self._targets = {
            table: targets[table] for table in targets if table not in self.left_out
        }
        self._shown: dict[TableName, int] = {}
        spark.sql(f"create database if not exists {self._database}")
        for table, reason in self.left_out.items():
            _log.warning("%s is not published: %s", table, reason)
            if reason == NAME_COLLIDES:
                spark.sql(f"drop view if exists {self._name(table)}")

    def refresh(self) -> None:
        """Update the view of each changed target to its latest commit."""
        with side_by_side(self._spark) as submit:
            for table, target in self._targets.items():
                if self._shown.get(table) != target.table.commit().version:
                    submit(partial(self._publish, table, target))

    def _publish(self, table: TableName, target: Target) -> None:
        version = target.table.commit().version
        soft_delete_columns = (
            [IS_DELETED, DELETED_MS]
            if target.options.deletes == DeleteMode.FLAG
            else []
        )
        base_columns = (
            f"{identifier(c.name)} comment {literal(c.comment)}"
            for c in target.schema.base
        )
        added_columns = (identifier(column.name) for column in target.schema.added)
        view_spec = f"{self._name(table)} ({', '.join([*base_columns, UPDATE_TIME_COLUMN, *added_columns, *soft_delete_columns])})"
        self._spark.sql(f"create or replace view {view_spec} as {target.read_sql()}")
        self._shown[table] = version

    def _name(self, table: TableName) -> str:
        return f"{self._database}.{identifier(table.route)}"
