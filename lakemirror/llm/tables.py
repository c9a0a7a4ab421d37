"""Materialize intermediate tables in shared storage, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from lakemirror.session import new_work_folder

Store = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet and reload it. Files are retained, as they may be read any time."""
    return _write_and_reload(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    folder = new_work_folder(spark, purpose)
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id column. Materialize the result immediately to keep the ids stable."""
    return df.withColumn(name, monotonically_increasing_id())


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
