"""Format durations and relative times as Chinese display strings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, when

from lakemirror.functions.date_math import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    from_millis,
    millis_before,
    to_whole_units,
)
from lakemirror.functions.date_text import ISO_DATE_FORMAT, format_timestamp

# Labels for days, hours, minutes and seconds.
_UNIT_LABELS = {DAY_MS: "天", HOUR_MS: "小时", MINUTE_MS: "分钟", SECOND_MS: "秒"}
# Labels for "ago", "yesterday" and "just now".
_AGO = "前"
_YESTERDAY = "昨天"
_JUST_NOW = "刚刚"


def format_time_remaining(millis: Column, as_of: datetime) -> Column:
    """Format the time from ``as_of`` to an epoch time in its largest whole unit, or as ``0``."""
    remaining_ms = -millis_before(millis, as_of)
    candidates = [
        when(remaining_ms >= unit_ms, _format_unit_count(remaining_ms, unit_ms))
        for unit_ms in _UNIT_LABELS
    ]
    return coalesce(*candidates, when(millis.isNotNull(), "0"))


def format_time_ago(millis: Column, as_of: datetime) -> Column:
    """Format an epoch time as "just now", minutes or hours ago, "yesterday", or a date if older."""
    elapsed_ms = millis_before(millis, as_of)

    def exceeds(threshold_ms: int) -> Column:
        # Only whole seconds count toward the threshold.
        return elapsed_ms >= threshold_ms + SECOND_MS

    return (
        when(
            exceeds(2 * DAY_MS), format_timestamp(from_millis(millis), ISO_DATE_FORMAT)
        )
        .when(exceeds(DAY_MS), _YESTERDAY)
        .when(exceeds(HOUR_MS), _format_unit_count(elapsed_ms, HOUR_MS, _AGO))
        .when(exceeds(5 * MINUTE_MS), _format_unit_count(elapsed_ms, MINUTE_MS, _AGO))
        .when(millis.isNotNull(), _JUST_NOW)
    )


def format_duration(duration_ms: Column, template: str) -> Column:
    """Fill ``dd``, ``hh`` and ``mm`` in ``template`` from a duration; zeros if it is negative."""
    clamped_ms = when(duration_ms < 0, 0).otherwise(duration_ms)
    parts = {
        "dd": to_whole_units(clamped_ms, DAY_MS),
        "hh": to_whole_units(clamped_ms % DAY_MS, HOUR_MS),
        "mm": to_whole_units(clamped_ms % HOUR_MS, MINUTE_MS),
    }
    text = lit(template)
    for placeholder, part in parts.items():
        text = replace(text, lit(placeholder), part.cast("string"))
    return text


def _format_unit_count(duration_ms: Column, unit_ms: int, suffix: str = "") -> Column:
    count = to_whole_units(duration_ms, unit_ms).cast("string")
    return concat(count, lit(_UNIT_LABELS[unit_ms] + suffix))
