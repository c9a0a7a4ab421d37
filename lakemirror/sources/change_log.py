"""Batch and streaming readers for the landed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import repartition_if_small
from lakemirror.sinks.files import HadoopFileSystem

MESSAGE_SCHEMA = (
    "msg_id bigint, received_at timestamp_ntz, msg_key string, payload string"
)
MESSAGE_COLUMNS = ("msg_id", "received_at", "msg_key", "payload")

# Input bytes per core in each micro-batch, which bounds the batch size when there is a backlog.
_BATCH_BYTES_PER_CORE = 128 * 2**20
_MAX_KAFKA_PARTITIONS = 2**12


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a Parquet file or folder."""
    return repartition_if_small(
        spark.read.schema(MESSAGE_SCHEMA).parquet(path), "msg_id"
    )


def stream_messages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Parquet file or folder, picking up new files as they arrive."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source requires a folder or a glob, so match the single file with a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.options(**_batch_size_options(spark, files_per_batch))
    return reader.schema(MESSAGE_SCHEMA).parquet(path)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of text files with one ``payload`` per line."""
    reader = spark.readStream.options(**_batch_size_options(spark, files_per_batch))
    return reader.text(folder).withColumnRenamed("value", "payload")


def kafka_messages(records_df: DataFrame) -> DataFrame:
    """Convert a single topic's records from Spark's Kafka source to messages.

    Message IDs support up to 4,096 partitions. A record from a partition beyond that raises an
    error to prevent ID collisions.
    """
    error_sql = (
        f"raise_error('the topic has more than {_MAX_KAFKA_PARTITIONS} partitions')"
    )
    partition_sql = f"if(partition < {_MAX_KAFKA_PARTITIONS}, partition, {error_sql})"
    since_epoch_sql = "unix_millis(timestamp) * interval '0.001' second"
    return records_df.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + {partition_sql} as msg_id",
        f"timestamp_ntz'1970-01-01 00:00:00' + {since_epoch_sql} as received_at",
        "string(key) as msg_key",
        "string(value) as payload",
    )


def _batch_size_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": files_per_batch}
    return {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
