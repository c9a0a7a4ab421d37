"""Load a source table in evenly sized key ranges, with support for resuming after a failure."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampNTZType

from lakemirror.frames import collect_bounded, side_by_side
from lakemirror.functions.sql_text import identifier
from lakemirror.jobs.sync import LoadReport
from lakemirror.operators.ordered import with_rank
from lakemirror.sinks.versioned import VersionedTable

_log = logging.getLogger(__name__)


class ChunkedLoad:
    """Load the target at ``location`` in chunks, each covering one key range.

    Each chunk is read with a predicate the database can serve from its primary key index, and is
    committed separately. The database must sort string keys in binary order, as Spark does. Null
    key values, which can occur in exports, sort first.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str]) -> None:
        self._key = list(key)
        self._ranges = VersionedTable(spark, f"{location}/ranges")
        self._table = VersionedTable(spark, f"{location}/rows", sort_by=key)
        self._publishing = Lock()

    def run(
        self, source: DataFrame, chunks: int = 16, up_to: int | None = None
    ) -> LoadReport:
        """Load the pending chunks concurrently, optionally only through chunk number ``up_to``.

        The first run splits the keys as evenly as possible; later runs reuse the stored ranges.
        """
        if not self._ranges.log.exists():
            self._ranges.overwrite(
                self._last_keys(source, chunks), report={"chunks": chunks}
            )
        bounds_df = self._ranges.read().orderBy(*map(identifier, self._key))
        upper_bounds = collect_bounded(
            bounds_df, self._ranges.commit().report["chunks"], "key ranges"
        )
        initial_state = {"key": self._key, "finished": [], "runs": 0}
        state = self._table.create(
            _with_chunk_metadata(source, 0, 0).schema, initial_state
        ).properties
        # The first and last ranges are unbounded to include rows added since the split.
        bounds = [None, *upper_bounds[:-1], None]
        with side_by_side(source.sparkSession) as submit:
            for chunk_no in range(1, len(upper_bounds[:up_to]) + 1):
                if chunk_no not in state["finished"]:
                    chunk_df = source.where(
                        _is_in_key_range(bounds[chunk_no - 1], bounds[chunk_no], source)
                    )
                    submit(partial(self._load, chunk_df, chunk_no, state["runs"] + 1))
        report = LoadReport(source.count(), self.read().count())
        _log.log(
            logging.INFO if report.complete else logging.WARNING, "loaded %s", report
        )
        return report

    def read(self) -> DataFrame:
        """Return the rows of all completed chunks, with their ``chunk_no`` and ``load_run``."""
        return self._table.read()

    def _last_keys(self, source: DataFrame, chunks: int) -> DataFrame:
        key_cols = [identifier(name) for name in self._key]
        ranked_df = with_rank(source.select(*key_cols), key_cols, "__rank")
        total = max(ranked_df.count(), 1)
        chunk, next_chunk = (
            f"({rank}) * {chunks} div {total}" for rank in ("__rank", "__rank + 1")
        )
        return ranked_df.where(f"{chunk} < {next_chunk}").drop("__rank")

    def _load(self, chunk_df: DataFrame, chunk_no: int, run_no: int) -> None:
        segment = self._table.write(
            _with_chunk_metadata(chunk_df, chunk_no, run_no), rebalance=True
        )
        with self._publishing:
            head = self._table.commit()
            progress = {
                "finished": [*head.properties["finished"], chunk_no],
                "runs": run_no,
            }
            commit = head.successor(
                "chunk",
                segments=[*head.segments, segment],
                properties=head.properties | progress,
            )
            self._table.log.publish(commit)


def _with_chunk_metadata(df: DataFrame, chunk_no: int, run_no: int) -> DataFrame:
    return df.withColumns({"chunk_no": lit(chunk_no), "load_run": lit(run_no)})


def _is_in_key_range(lower: Row | None, upper: Row | None, source: DataFrame) -> Column:
    """Build the condition ``lower < key <= upper`` in a form that supports predicate pushdown."""

    def is_greater_than(bound: Row) -> Column:
        predicate = lit(False)
        for name, value in reversed(bound.asDict().items()):
            key_col = col(identifier(name))
            data_type = source.schema[name].dataType
            # A naive datetime literal would be interpreted in the local time zone, so use a string.
            bound_lit = lit(
                str(value) if data_type == TimestampNTZType() else value
            ).cast(data_type)
            if value is None:
                predicate = key_col.isNotNull() | predicate
            else:
                predicate = key_col.isNotNull() & (
                    (key_col > bound_lit) | ((key_col == bound_lit) & predicate)
                )
        return predicate

    return (is_greater_than(lower) if lower else lit(True)) & (
        ~is_greater_than(upper) if upper else lit(True)
    )
