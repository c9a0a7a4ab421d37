"""Window and ranking operations that stay parallel under heavy key skew.

A regular window sends all rows for a key to one task. Here, each key's rows are split into ordered
*chunks*, each with its own window partition. Only one or two boundary rows per chunk enter a
key-level window, which propagates results between chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from lakemirror.frames import collect_bounded
from lakemirror.session import checkpoint_df

_HISTOGRAM_BITS = 12
# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_INDEX_BITS = 33


class Ordering(NamedTuple):
    """Partitioning by ``key`` and sorting by ``order``, which must be unique within a key.

    ``chunk`` must be non-decreasing in ``order``, and each chunk must fit in one task.
    """

    key: Sequence[str]
    order: Sequence[str]
    chunk: Column


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``ahead``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def count_before(condition: Column) -> RunningAggregate:
    """Build a running count of the key's preceding rows that satisfy ``condition``."""
    return RunningAggregate(
        condition.cast("bigint"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value`` over the key's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over the key's following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, ahead=True)


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, excluding the current row from each result."""
    chunk_window, boundary_window = _windows(ordering)
    is_first = row_number().over(chunk_window.orderBy(*ordering.order)) == 1
    chunk_totals, chunk_prefixes, results = {}, {}, {}
    for name, (value, aggregate, combine, descending) in aggregates.items():
        order_by = [
            desc(column) if descending else asc(column) for column in ordering.order
        ]
        chunk_totals[name] = when(is_first, aggregate(value).over(chunk_window))
        chunk_prefixes[name] = aggregate(col(name)).over(
            _preceding_rows_window(boundary_window, order_by)
        )
        prefix = aggregate(col(name)).over(chunk_window)
        results[name] = combine(
            prefix,
            aggregate(value).over(_preceding_rows_window(chunk_window, order_by)),
        )
    return (
        _with_chunk(df, ordering)
        .withColumns({"_own_chunk": _chunk_partition_key(is_first), **chunk_totals})
        .withColumns(chunk_prefixes)
        .withColumns(results)
        .drop("_hash", "_chunk", "_own_chunk")
    )


def with_previous(
    df: DataFrame, ordering: Ordering, output_column: str, value: Column
) -> DataFrame:
    """Add ``output_column`` with the ``value`` of the key's previous row, like ``lag``."""
    chunk_window, boundary_window = (
        window.orderBy(*ordering.order) for window in _windows(ordering)
    )
    is_first = row_number().over(chunk_window) == 1
    is_last = isnull(lead(lit(True)).over(chunk_window))
    chunk_columns = {
        "_first": is_first,
        "_own_chunk": _chunk_partition_key(is_first | is_last),
        output_column: lag(value).over(chunk_window),
    }
    previous = when(col("_first"), lag(value).over(boundary_window)).otherwise(
        col(output_column)
    )
    return (
        _with_chunk(df, ordering)
        .withColumns(chunk_columns)
        .withColumn(output_column, previous)
        .drop("_hash", "_chunk", "_first", "_own_chunk")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add ``output_column``: a zero-based global rank by ``order_by``, which should be unique.

    Each task numbers one range partition. Only the partition row counts go to a single task.
    """
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint_df(
        sorted_rows.withColumn(output_column, monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", shiftright(output_column, _ROW_INDEX_BITS))
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        indexed.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_earlier"))
    )
    rank = col("_earlier") + col(output_column) % 2**_ROW_INDEX_BITS
    ranked = indexed.join(broadcast(offsets), "_range").withColumn(output_column, rank)
    return ranked.drop("_range", "_earlier")


def nth_in_order(df: DataFrame, order_by: Sequence[str], rank: int) -> tuple[int, ...]:
    """Return the exact values of the integer ``order_by`` columns at the one-based ``rank``.

    Avoids a sort by building a histogram of about 4,000 buckets, then repeating within the bucket
    that contains the rank until one value remains. This takes at most six scans per column.
    """
    values = []
    for name in order_by:
        value = col(name).cast("bigint")
        low, high = -(2**63), 2**63 - 1
        while low < high:
            low, high, rank = _find_rank_bucket(
                df.where(value.between(low, high)), value, high - low, rank
            )
        values.append(low)
        df = df.where(value == low)
    return tuple(values)


def _find_rank_bucket(
    df: DataFrame, value: Column, range_width: int, rank: int
) -> tuple[int, int, int]:
    """Return the bounds of the bucket containing ``rank``, and the rank within that bucket."""
    bucket = shiftright(value, max(range_width.bit_length() - _HISTOGRAM_BITS, 0))
    histogram = df.groupBy(bucket).agg(F.min(value), F.max(value), F.count("*"))
    buckets = collect_bounded(histogram, 2**_HISTOGRAM_BITS + 1, "histogram buckets")
    for _, low, high, count in sorted(buckets):
        if 0 < rank <= count:
            return low, high, rank
        rank -= count
    raise ValueError("no row has that rank")


def _with_chunk(df: DataFrame, ordering: Ordering) -> DataFrame:
    # The windows sort by the key hash first, which short-circuits most comparisons.
    return df.withColumns({"_hash": xxhash64(*ordering.key), "_chunk": ordering.chunk})


def _windows(ordering: Ordering) -> tuple[WindowSpec, WindowSpec]:
    """Return the per-chunk window and the window that groups boundary rows (null ``_own_chunk``)."""
    key = ("_hash", *ordering.key)
    return Window.partitionBy(*key, "_chunk"), Window.partitionBy(*key, "_own_chunk")


def _chunk_partition_key(is_boundary: Column) -> Column:
    return when(~is_boundary, col("_chunk"))


def _preceding_rows_window(
    window: WindowSpec, order_by: Sequence[Column]
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
