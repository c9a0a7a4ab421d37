"""Jobs that apply a write log to a keyed table.

Each write has a ``batch_no``, a ``write_kind`` that is constant within its batch, and a
``write_id`` that increases within the batch. The remaining columns make up the record.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakemirror.operators.ordered import nth_in_order
from lakemirror.operators.record_writes import APPEND, DEFAULT_BUCKETS, RecordLayout
from lakemirror.session import checkpoint_df
from lakemirror.sinks.keyed import KeyedTable

_WRITE_ORDER = ("batch_no", "write_id")
_BATCH_PAGE_SIZE = 1000


def open_table(
    writes: DataFrame,
    location: str,
    name: str,
    partition_column: str,
    key_column: str,
    num_buckets: int = DEFAULT_BUCKETS,
) -> KeyedTable:
    """Open the table at ``location``, creating it from the schema of ``writes`` if absent.

    A write rewrites one bucket of its partition; aim for a few hundred megabytes per bucket.
    """
    layout = RecordLayout(partition_column, key_column, _WRITE_ORDER, num_buckets)
    schema = writes.drop("write_kind").schema
    return KeyedTable.create_if_absent(
        writes.sparkSession, location, name, schema, layout
    )


def apply_batches(table: KeyedTable, writes: DataFrame) -> None:
    """Apply pending batches to ``table``, one commit per batch. Safe to rerun after a failure."""
    table.apply(writes, col("batch_no"), col("write_kind"))


def append_batches(table: KeyedTable, writes: DataFrame) -> None:
    """Append pending batches to ``table`` without key lookups, one commit per batch."""
    table.apply(writes, col("batch_no"), lit(APPEND))


def iter_batch_numbers(writes: DataFrame) -> Iterator[int]:
    """Yield the distinct batch numbers in ascending order, fetching one page at a time."""
    remaining_df = batch_numbers_df = writes.select("batch_no").distinct()
    while page := remaining_df.orderBy("batch_no").take(_BATCH_PAGE_SIZE):
        yield from (row.batch_no for row in page)
        remaining_df = batch_numbers_df.where(f"batch_no > {page[-1].batch_no}")


def first_half(records: DataFrame) -> DataFrame:
    """Return the records for the earliest ``n // 2`` of ``n`` distinct writes."""
    positions_df = checkpoint_df(records.select(*_WRITE_ORDER).distinct())
    midpoint = positions_df.count() // 2
    if midpoint == 0:
        return records.where("false")
    batch_no, write_id = nth_in_order(positions_df, _WRITE_ORDER, midpoint)
    in_last_batch = f"batch_no = {batch_no} and write_id <= {write_id}"
    return records.where(f"batch_no < {batch_no} or ({in_last_batch})")
