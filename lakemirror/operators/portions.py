"""Size log partitions by their uncompressed payload bytes.

Spark sizes scans and shuffles by compressed bytes. A change log compresses about 8x and expands
further when its images are parsed, so a default-sized partition can use gigabytes of memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import repartition_if_small
from lakemirror.operators.events import is_raw

PARTITION_BYTES_SETTING = "spark.lakemirror.log.portionBytes"
_DEFAULT_PARTITION_BYTES = 64 * 2**20


def target_partition_count(messages: DataFrame) -> int:
    """Return the partition count for the target size, no lower than the current non-empty count."""
    return _measure_partitions(messages)[0]


def repartition_by_size(
    messages: DataFrame, partition_column: str = "msg_id"
) -> DataFrame:
    """Repartition ``messages`` to roughly the target size or less if any partition exceeds it."""
    num_partitions, is_oversized = _measure_partitions(messages)
    if not is_oversized:
        return repartition_if_small(messages, partition_column)
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(max(num_partitions, parallelism), partition_column)


def _measure_partitions(messages: DataFrame) -> tuple[int, bool]:
    """Return the target partition count and whether any partition exceeds the target size."""
    target_bytes = int(
        messages.sparkSession.conf.get(
            PARTITION_BYTES_SETTING, str(_DEFAULT_PARTITION_BYTES)
        )
    )
    payload_sql = "payload" if is_raw(messages) else "to_json(struct(*))"
    non_empty_count, total_bytes, largest_bytes = (
        messages.selectExpr(
            "spark_partition_id() as task", f"octet_length({payload_sql}) as size"
        )
        .groupBy("task")
        .agg(F.sum("size").alias("size"))
        .selectExpr("count(*)", "coalesce(sum(size), 0)", "coalesce(max(size), 0)")
        .first()
    )
    return (
        max(1, non_empty_count, math.ceil(total_bytes / target_bytes)),
        largest_bytes > target_bytes,
    )
