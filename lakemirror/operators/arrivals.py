"""Detect messages that arrive out of log order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from lakemirror.functions.date_math import MINUTE_MS, floor_to, to_millis
from lakemirror.operators.events import (
    ALL_OPS,
    NO_IMAGES,
    POSITION_COLUMNS,
    TABLE,
    row_events,
)
from lakemirror.operators.lookup import join_lookup
from lakemirror.operators.ordered import Ordering, max_before, with_running_aggregates
from lakemirror.session import checkpoint_df

# Log2 of the chunk size used to split messages that share an arrival timestamp.
_CHUNK_MESSAGE_BITS = 12


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Return row events that arrived after a newer change with the same table and ``msg_key``."""
    key = ("msg_key", *TABLE)
    keyed_messages = messages.where("msg_key is not null").withColumn(
        "received_ms", to_millis(col("received_at"))
    )
    events = row_events(keyed_messages, ALL_OPS, NO_IMAGES).select(
        *key, struct(*POSITION_COLUMNS).alias("position"), "msg_id", "received_ms"
    )
    arrivals = with_running_aggregates(
        with_arrival_chunk(events, keyed_messages),
        Ordering(key, ["received_ms", "msg_id"], col("chunk")),
        newest=max_before(struct("position", "msg_id", "received_ms")),
    )
    return arrivals.where("newest.position > position").selectExpr(
        *("msg_id", *TABLE, "msg_key"),
        "newest.msg_id as newer_msg_id",
        "received_ms - newest.received_ms as late_ms",
    )


def with_arrival_chunk(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Add a ``chunk`` column of task-sized ranges, ordered by ``received_ms`` and ``msg_id``.

    A chunk usually covers one minute. A backfill or a burst of duplicates can give many of the
    source ``messages`` the same timestamp, so skewed timestamps are split further by ``msg_id``.
    """
    minute = floor_to(col("received_ms"), MINUTE_MS).alias("minute")
    counts = (
        messages.groupBy("received_ms")
        .count()
        .where(f"count > {2**_CHUNK_MESSAGE_BITS}")
    )
    # The collected list is bounded by the number of milliseconds in a minute.
    skewed = checkpoint_df(
        counts.groupBy(minute).agg(collect_list("received_ms").alias("times"))
    )
    # The step increments at each skewed timestamp and just after it, so it is odd exactly on them.
    step_lambda = (
        "(step, time) -> step + int(received_ms >= time) + int(received_ms > time)"
    )
    id_bucket = f"if(step % 2 = 1, shiftright(msg_id, {_CHUNK_MESSAGE_BITS}), 0)"
    return (
        join_lookup(events.select("*", minute), skewed, ["minute"], "left")
        .selectExpr("*", f"coalesce(aggregate(times, 0, {step_lambda}), 0) as step")
        .selectExpr(*events.columns, f"struct(minute, step, {id_bucket}) as chunk")
    )
