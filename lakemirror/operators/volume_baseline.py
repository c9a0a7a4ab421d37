"""Hourly change volume baselines and anomaly alerts for each table.

The baseline is the table's mean rate multiplied by hour-of-day and weekday/weekend seasonal
factors. Each table's factors are shrunk toward the pooled factors of all tables, with stronger
shrinkage for low-volume tables to avoid overfitting to noise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from lakemirror.functions.date_math import HOUR_MS, floor_to, from_millis, millis_of
from lakemirror.operators.events import TABLE, deduplicate_events
from lakemirror.session import checkpoint_df

_SEASONS = ("hour(commit_hour)", "weekday(date(commit_hour)) >= 5")
# Weight of the pooled prior, equivalent to this many expected changes in the table itself.
_POOLED_WEIGHT = 100.0


def volume_alerts(
    changes: DataFrame,
    train_start: datetime,
    monitor_start: datetime,
    monitor_end: datetime,
) -> DataFrame:
    """Compare hourly volumes from ``monitor_start`` onward with a baseline fit on earlier hours.

    All three timestamps must be on the hour. Tables with no training data are excluded.
    """
    start_ms, split_ms, end_ms = map(
        millis_of, (train_start, monitor_start, monitor_end)
    )
    hourly_counts = _hourly_counts(changes, start_ms, end_ms).withColumn(
        "learn", col("hour_ms") < split_ms
    )
    mean = avg(expr("if(learn, actual, null)")).over(Window.partitionBy(*TABLE))
    hourly_counts = checkpoint_df(
        hourly_counts.withColumn("mean", mean).where("mean > 0")
    )
    model = hourly_counts.withColumn("expected", col("mean"))
    for season_expr in _SEASONS:
        model = _apply_seasonality(model, hourly_counts, season_expr)
    return model.where("not learn").selectExpr(
        *TABLE,
        "commit_hour",
        "actual",
        "expected",
        "abs(actual - expected) > 3 + expected / 2 + 4 * sqrt(expected) as alert",
    )


def _hourly_counts(changes: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Count distinct changes per table and hour in the period, filling missing hours with zero."""
    hour_ms = floor_to(col("commit_ms"), HOUR_MS).alias("hour_ms")
    period_changes = changes.where(col("commit_ms").between(start_ms, end_ms - 1))
    counts_by_table = (
        deduplicate_events(period_changes, "commit_ms")
        .groupBy(*TABLE, hour_ms)
        .count()
        .groupBy(*TABLE)
        .agg(
            map_from_entries(collect_list(struct("hour_ms", "count"))).alias("by_hour")
        )
    )
    hour_buckets = sequence(lit(start_ms), lit(end_ms - 1), lit(HOUR_MS)).cast(
        "array<bigint>"
    )
    return counts_by_table.withColumn("hour_ms", explode(hour_buckets)).select(
        *TABLE,
        "hour_ms",
        from_millis(col("hour_ms")).alias("commit_hour"),
        expr("coalesce(try_element_at(by_hour, hour_ms), 0) as actual"),
    )


def _apply_seasonality(
    model: DataFrame, hourly_counts: DataFrame, season_expr: str
) -> DataFrame:
    """Scale ``expected`` by the smoothed ratio of each season's training rate to the table mean."""
    actual_total = F.sum(expr("if(learn, actual, 0)"))
    # Sum as a decimal so that floating-point rounding cannot make the result depend on row order.
    expected_total = F.sum(expr("cast(if(learn, mean, 0) as decimal(28, 12))"))
    # Small enough to broadcast: at most one row per hour of the day.
    priors = hourly_counts.groupBy(expr(season_expr).alias("season")).agg(
        ((actual_total + 1) / (expected_total.cast("double") + 1)).alias("prior")
    )
    window = Window.partitionBy("season", *TABLE)
    factor = (actual_total.over(window) + _POOLED_WEIGHT * col("prior")) / (
        expected_total.over(window) + _POOLED_WEIGHT
    )
    return (
        model.withColumn("season", expr(season_expr))
        .join(broadcast(priors), "season")
        .withColumn("expected", col("expected") * factor)
        .drop("season", "prior")
    )
