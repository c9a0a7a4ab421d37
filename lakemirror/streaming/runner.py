"""Start a streaming query, await its termination, and restart it on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakemirror.frames import repartition_if_small
from lakemirror.functions.date_math import millis_of
from lakemirror.model import BatchId
from lakemirror.sinks.versioned import VersionedTable

_log = logging.getLogger(__name__)

# Set by Spark while a batch runs. The ID is stored in the checkpoint, so it survives restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a trigger and a restart policy.

    Without an ``interval``, the query processes the available data and stops; with one, it runs
    indefinitely. A failed query restarts from its ``checkpoint``, at most ``max_restarts`` times
    per ``restart_window``.
    """

    checkpoint: str
    interval: timedelta | None = None
    max_restarts: int = 3
    restart_window: timedelta = timedelta(minutes=10)
    restart_delay: timedelta = timedelta(minutes=1)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, BatchId], object],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` on each micro-batch. A failed batch is retried with the same ID."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            handler(batch_df, BatchId(query_id, batch_no))

        self.run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Run ``writer`` until the query finishes, is stopped, or exceeds the restart limit."""
        writer = writer.queryName(self.checkpoint).option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{millis_of(self.interval)} milliseconds"
            )
        failure_times: list[float] = []
        while True:
            try:
                writer.start().awaitTermination()
                return
            except StreamingQueryException as error:
                now = time.monotonic()
                window_start = now - self.restart_window.total_seconds()
                failure_times = [
                    *(ts for ts in failure_times if ts > window_start),
                    now,
                ]
                if len(failure_times) > self.max_restarts:
                    raise
                _log.warning(
                    "stream failed, restarting in %s: %s", self.restart_delay, error
                )
                time.sleep(self.restart_delay.total_seconds())

    def stop(self, spark: SparkSession) -> None:
        """Stop the running query from another thread. A later run resumes from the checkpoint."""
        for query in spark.streams.active:
            if query.name == self.checkpoint:
                query.stop()


def append_each_batch(
    table: VersionedTable,
    messages: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    runner: StreamRunner,
) -> None:
    """Transform each micro-batch of ``messages`` and append it to ``table`` exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(transform(repartition_if_small(batch_df, "msg_id")), batch_id)

    table.create(transform(messages).schema)
    runner.for_each_batch(messages, append_batch)
