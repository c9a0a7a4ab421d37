"""Health metrics for the change stream. ``changes`` are row events with op c, u or d."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from lakemirror.functions.date_math import floor_to, millis_of, to_millis
from lakemirror.model import LOG_START, Position
from lakemirror.operators.events import (
    LOG_ORDER,
    NO_IMAGES,
    POSITION_COLUMNS,
    TABLE,
    all_events,
    commit_day,
)
from lakemirror.operators.keys import ROW_KEY
from lakemirror.operators.routing import Tables, is_listed, tables_to_df
from lakemirror.session import checkpoint_df

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def lag_ms() -> Column:
    """Return the lag in milliseconds between a message's source commit and its arrival."""
    return to_millis(col("received_at")) - col("commit_ms")


def log_end_position(messages: DataFrame) -> Position:
    """Return the position just after the last ingested event, where a sync of new changes starts."""
    last = (
        all_events(messages, NO_IMAGES).agg(F.max(struct(*POSITION_COLUMNS))).first()[0]
    )
    return Position(last.file_no, last.pos, last.row_no + 1) if last else LOG_START


def table_positions(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return each listed table's last change and its lag behind the latest commit in the log."""
    summary = checkpoint_df(
        changes.groupBy(*_table_grouping_columns(tables)).agg(
            F.max(struct(*LOG_ORDER, "commit_ms")).alias("last"),
            F.max("commit_ms").alias("newest_ms"),
        )
    )
    latest_commit_ms = lit(summary.agg(F.max("newest_ms")).first()[0]).cast("bigint")
    return (
        tables_to_df(changes.sparkSession, tables)
        .join(summary, list(TABLE), "left")
        .select(*TABLE, *(f"last.{name}" for name in (*POSITION_COLUMNS, "commit_ms")))
        .withColumn("behind_ms", latest_commit_ms - col("commit_ms"))
    )


def silences(changes: DataFrame, tables: Tables, max_gap: timedelta) -> DataFrame:
    """Find each listed table's idle periods longer than ``max_gap`` within the log's time range."""
    max_gap_ms = millis_of(max_gap)
    # A reportable gap cannot fit inside a bucket, so only its first and last change are needed.
    buckets = checkpoint_df(
        changes.groupBy(
            *_table_grouping_columns(tables), floor_to(col("commit_ms"), max_gap_ms + 1)
        )
        .agg(F.min("commit_ms").alias("first_ms"), F.max("commit_ms").alias("last_ms"))
        .selectExpr(*TABLE, "first_ms", "last_ms", "false as is_edge")
    )
    time_range = buckets.agg(F.min("first_ms"), F.max("last_ms")).first()
    boundaries = (
        tables_to_df(changes.sparkSession, tables)
        .withColumn("first_ms", explode(lit(list(time_range)).cast("array<bigint>")))
        .selectExpr("*", "first_ms as last_ms", "true as is_edge")
    )
    table_window = Window.partitionBy(*TABLE).orderBy("first_ms", "last_ms", "is_edge")
    return (
        buckets.where("db is not null")
        .unionByName(boundaries)
        .withColumn("from_ms", lag("last_ms").over(table_window))
        .selectExpr(
            *TABLE,
            "from_ms",
            "first_ms as to_ms",
            "first_ms - from_ms as silent_ms",
            "is_edge as ongoing",
        )
        .where(col("silent_ms") > max_gap_ms)
    )


def daily_lag(changes: DataFrame) -> DataFrame:
    """Compute approximate lag percentiles and the exact maximum per table and commit day."""
    percentiles = percentile_approx("lag", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return (
        changes.withColumn("lag", lag_ms())
        .groupBy(*TABLE, commit_day())
        .agg(
            count("*").alias("messages"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
            percentiles[2].alias("p99_ms"),
            F.max("lag").alias("max_ms"),
        )
    )


def changed_keys(changes: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys per table."""
    sketch = hll_sketch_agg(xxhash64("msg_key"), _SKETCH_BITS)
    daily_sketches = (
        changes.where("msg_key is not null")
        .groupBy(*TABLE, commit_day())
        .agg(count("*").alias("messages"), sketch.alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(*TABLE).orderBy("commit_day")
    )
    return daily_sketches.select(
        *TABLE,
        "commit_day",
        "messages",
        hll_sketch_estimate("sketch").alias("keys_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def hottest_keys(changes: DataFrame, top: int) -> DataFrame:
    """Return each table's ``top`` most frequently changed keys. Requires a ``row_key`` column."""
    counts = (
        changes.select(*ROW_KEY, *POSITION_COLUMNS, "op")
        .distinct()
        .groupingSets([ROW_KEY, TABLE], *ROW_KEY)
        .agg(count("*").alias("changes"))
    )
    # The table total has a null key and ranks first. Spark applies the rank limit in each task
    # before the shuffle, so no single task receives all of a table's keys.
    rank_window = Window.partitionBy(*TABLE).orderBy(
        desc("changes"), asc_nulls_first("row_key")
    )
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top + 1)
        .withColumn("total", F.max("changes").over(Window.partitionBy(*TABLE)))
        .where("row_key is not null")
        .selectExpr(
            *TABLE,
            "place - 1 as key_rank",
            "row_key",
            "changes",
            "changes / total as change_share",
        )
    )


def _table_grouping_columns(tables: Tables) -> list[Column]:
    """Return grouping columns that collapse all unlisted tables into a single null group."""
    return [when(is_listed(tables), col(name)).alias(name) for name in TABLE]
