"""Streaming jobs that split, deduplicate and parse the raw change log before it is applied."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from lakemirror.frames import cached, repartition_if_small
from lakemirror.model import HASH_PARTITIONS, BatchId
from lakemirror.operators.events import (
    ROW_IMAGE_SQL,
    NO_IMAGES,
    POSITION_COLUMNS,
    TABLE,
    all_events,
    images_digest,
    parse_messages,
)
from lakemirror.operators.key_filter import MAYBE, filter_by_keys
from lakemirror.sinks.versioned import MergeOnReadSpec, VersionedTable
from lakemirror.sources.change_log import MESSAGE_COLUMNS
from lakemirror.streaming.runner import StreamRunner, append_each_batch

# The position comes first because it resolves most comparisons in a sort-based aggregation.
_EVENT_DEDUP_KEY = ("pos", "images", "file_no", "row_no", *TABLE, "op")


def split_by_kind(lines: DataFrame, location: str, runner: StreamRunner) -> DataFrame:
    """Write row events, schema events, other objects and malformed lines to separate partitions.

    Spark's file sink records the files of every committed batch, so each line is written exactly
    once. Returns all lines written so far.
    """
    parsed = parse_messages(lines, NO_IMAGES).select(
        *TABLE, *POSITION_COLUMNS, "op", "payload", "kind"
    )
    runner.run(
        parsed.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", location)
    )
    return lines.sparkSession.read.schema(parsed.schema).parquet(location)


def count_by_kind(lines: DataFrame) -> DataFrame:
    """Count the lines written by :func:`split_by_kind` per kind and table."""
    filled = lines.fillna("", list(TABLE))
    return filled.groupBy("kind", *TABLE).agg(count("*").alias("line_count"))


class DistinctLog:
    """A deduplicated change log, with a narrow table of delivery counts per event.

    Duplicates arrive days apart, too late for a watermark, and tracking every event would grow the
    state store without bound. Each batch is instead anti-joined against the stored event keys.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = VersionedTable(spark, f"{location}/events")
        self._deliveries = VersionedTable(
            spark,
            f"{location}/deliveries",
            partition_by=f"pmod(hash({', '.join(_EVENT_DEDUP_KEY)}), {HASH_PARTITIONS})",
            folding=MergeOnReadSpec(
                _EVENT_DEDUP_KEY,
                lambda deliveries, _: _aggregate_deliveries_by_event(deliveries),
            ),
        )

    def follow(self, messages: DataFrame, runner: StreamRunner) -> None:
        """Ingest and deduplicate events from the ``messages`` stream."""
        events = _deduplicate_deliveries(messages)
        self.table.create(events.select("message.*", *_EVENT_DEDUP_KEY).schema)
        self._deliveries.create(events.drop("message").schema)
        runner.for_each_batch(messages, self._add)

    def read(self) -> DataFrame:
        """Return each event's first message with its table, position and op, using a plain scan."""
        return self.table.read().drop("images")

    def deliveries(self) -> DataFrame:
        """Return each event's minimum ``msg_id``, ``deliveries`` count and ``first_received``."""
        return self._deliveries.read().drop("images")

    def _add(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Append the batch's new events and record its deliveries.

        Event keys are committed last, so a replay doesn't mistake its own events for duplicates.
        """
        head = self._deliveries.commit()
        with cached(
            _deduplicate_deliveries(repartition_if_small(messages, "msg_id"))
        ) as events:
            stored = self._deliveries.load(head, head.segments)
            existing_keys = filter_by_keys(
                stored, events, _EVENT_DEDUP_KEY, MAYBE
            ).select(_event_identity("known"))
            new_events = events.join(
                existing_keys, _event_identity("own") == col("known"), "left_anti"
            )
            self.table.append(
                new_events.select("message.*", *_EVENT_DEDUP_KEY), batch_id
            )
            self._deliveries.append(events.drop("message"), batch_id)


class ParsedEventStore:
    """Parsed change log events, partitioned by arrival date and sorted by table.

    JSON parsing dominates the cost of any report on the log. Operators accept :meth:`read` in
    place of raw messages, which lets them scan only the columns and tables they need.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = VersionedTable(
            spark, location, "string(date(received_at))", sort_by=TABLE
        )

    def follow(self, messages: DataFrame, runner: StreamRunner) -> None:
        """Ingest events from the ``messages`` stream, including duplicates."""
        append_each_batch(self.table, messages, _parse_events_for_storage, runner)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the events that arrived on ``days``, or all events by default."""
        partitions = None if days is None else [day.isoformat() for day in days]
        return self.table.read(partitions=partitions).selectExpr("*", ROW_IMAGE_SQL)


def _parse_events_for_storage(messages: DataFrame) -> DataFrame:
    return all_events(messages).drop("payload", "image")


def _event_identity(alias: str) -> Column:
    """Return the deduplication key as a struct, for null-safe comparison."""
    return struct(*_EVENT_DEDUP_KEY).alias(alias)


def _deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    events = all_events(messages).withColumn("images", images_digest())
    deliveries = events.selectExpr(
        "*", "1 as deliveries", "received_at as first_received"
    )
    first_message = min_by(struct(*MESSAGE_COLUMNS), "msg_id").alias("message")
    return _aggregate_deliveries_by_event(deliveries, first_message)


def _aggregate_deliveries_by_event(
    deliveries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    return deliveries.groupBy(*_EVENT_DEDUP_KEY).agg(
        F.min("msg_id").alias("msg_id"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received").alias("first_received"),
        *extra_aggs,
    )
