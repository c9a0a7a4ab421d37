"""General-purpose DataFrame helpers with no change log logic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemirror.functions.sql_text import identifier

_MAX_CONCURRENT_JOBS = 8
# Maximum splits per input partition, so a small batch cannot flood a large cluster with tasks.
_MAX_SMALL_INPUT_PARTITIONS = 8


class SelectStep(NamedTuple):
    """A SELECT of SQL expressions that can be applied to a DataFrame or to a view's SQL query.

    With ``group_by``, ``columns`` are aggregates and follow the grouping columns.
    """

    columns: Sequence[str]
    where: str = ""
    group_by: Sequence[str] = ()

    def on(self, rows: DataFrame) -> DataFrame:
        rows = rows.where(self.where) if self.where else rows
        if self.group_by:
            return rows.groupBy(*map(expr, self.group_by)).agg(*map(expr, self.columns))
        return rows.selectExpr(*self.columns)

    def over(self, query: str) -> str:
        columns = ", ".join([*self.group_by, *self.columns])
        select = f"select {columns} from ({query}) where {self.where or 'true'}"
        ordinals = ", ".join(str(index + 1) for index in range(len(self.group_by)))
        return f"{select} group by {ordinals}" if ordinals else select


def apply_steps(rows: DataFrame, steps: Iterable[SelectStep]) -> DataFrame:
    """Apply ``steps`` to ``rows`` in order."""
    return reduce(lambda acc, step: step.on(acc), steps, rows)


def apply_steps_sql(query: str, steps: Iterable[SelectStep]) -> str:
    """Apply ``steps`` to a SQL query in order, like :func:`apply_steps`."""
    return reduce(lambda acc, step: step.over(acc), steps, query)


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive SQL expressions as columns, evaluating each only once per row.

    Spark inlines a projected expression into every filter that references it. It never inlines
    generator output, so the columns are passed through a single-row generator.
    """
    fields = ", ".join(
        f"{expression} as {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline_outer(array(struct({fields})))")


def with_hash_prefix(*key_columns: str | Column) -> list[str | Column]:
    """Prepend a hash of ``key_columns`` to speed up sorting in a window or sort-based aggregate.

    Spark compares the first eight bytes of the first column before comparing full rows, and
    real keys often share that prefix.
    """
    return [xxhash64(*key_columns), *key_columns]


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small config or summary DataFrame, raising if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected


def to_struct_type(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union ``dfs`` by name, or return an empty DataFrame with ``schema`` if there are none."""
    return reduce(
        DataFrame.unionByName, list(dfs) or [create_local_df(spark, [], schema)]
    )


def conformed_columns(rows: DataFrame, schema: str | StructType) -> list[Column]:
    """Return expressions that cast ``rows`` to ``schema``, filling missing columns with null."""
    existing_columns = set(rows.columns)

    def conform_column(name: str, data_type: str) -> Column:
        value = identifier(name) if name in existing_columns else "null"
        return expr(f"try_cast({value} as {data_type}) as {identifier(name)}")

    return [
        conform_column(field.name, field.dataType.simpleString())
        for field in to_struct_type(schema)
    ]


def repartition_if_small(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition an input that is too small for the scan to split, to increase parallelism.

    Large inputs already have many partitions and are returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if not 0 < 2 * num_partitions <= parallelism:
        return rows
    return rows.repartition(
        min(parallelism, _MAX_SMALL_INPUT_PARTITIONS * num_partitions), partition_column
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(
    spark: SparkSession, on_error: Callable[[], object] = lambda: None
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that submits steps to a thread pool, so small Spark jobs run concurrently.

    The block waits for all steps on exit. On the first error, ``on_error`` is called so it can
    stop running steps, pending steps are cancelled, and the error is re-raised.
    """
    futures = []
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        # Each step gets its own copy of the job group, so stopping a stream cancels them all.
        yield lambda step: futures.append(
            pool.submit(inheritable_thread_target(spark)(step))
        )
        for future in as_completed(futures):
            future.result()
    except BaseException:
        on_error()
        raise
    finally:
        pool.shutdown(cancel_futures=True)
