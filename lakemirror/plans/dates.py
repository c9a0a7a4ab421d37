"""Plans that apply the date functions to a vouchers table with manually entered dates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakemirror.functions import date_display, date_math, date_text
from lakemirror.functions.date_text import (
    CHINESE_DATE_FORMAT,
    MILLISECOND_FORMAT,
    COMPACT_DATETIME_FORMAT,
    COMPACT_DATE_FORMAT,
    ISO_DATE_FORMAT,
)
from lakemirror.jobs.date_cleaning import clean_dates
from lakemirror.plans.inputs import DEFAULT_UPDATE_TIME, InputTables
from lakemirror.session import new_work_folder

# Just after a year boundary, where "yesterday" calculations are most error-prone.
_AS_OF = datetime(2024, 1, 1, 0, 30)
_SHIFTS = {
    "plus_seconds": timedelta(seconds=45),
    "minus_minutes": timedelta(minutes=-90),
    "plus_hours": timedelta(hours=8),
    "plus_days": timedelta(days=30),
    "previous_day": timedelta(days=-1),
    "next_day": timedelta(days=1),
}


def clean_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vouchers with parsed dates, quarantine invalid rows and return each row's outcome."""
    vouchers = InputTables(spark, data_dir).table("vouchers")
    work_dir = new_work_folder(spark, "vouchers")
    cleaned = clean_dates(vouchers, "start_text", "end_text", work_dir)
    return cleaned.read().select("voucher_id", "start_at", "end_at", "outcome")


def date_parse_compact(
    spark: SparkSession, data_dir: str, layout: str = CHINESE_DATE_FORMAT
) -> DataFrame:
    """Parse ``start_text`` using the compact date, compact datetime and ``layout`` formats."""
    start = col("start_text")
    return _select_voucher_columns(
        spark,
        data_dir,
        short_date=date_text.parse(start, COMPACT_DATE_FORMAT).cast("date"),
        long_time=date_text.parse(start, COMPACT_DATETIME_FORMAT),
        pattern_date=date_text.parse(start, layout).cast("date"),
    )


def date_parse_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``start_text`` at its detected precision, from seconds to days."""
    parsed = date_text.parse_by_precision(col("start_text"))
    return _select_voucher_columns(spark, data_dir, parsed=parsed).select(
        "voucher_id", "parsed.*"
    )


def date_validate(
    spark: SparkSession, data_dir: str, delimiters: str = "-/: "
) -> DataFrame:
    """Validate the start date (before and after stripping ``delimiters``), hour and minute."""
    start = col("start_text")
    digits = date_text.without(start, delimiters)
    return _select_voucher_columns(
        spark,
        data_dir,
        valid_short=date_text.matches_format(start, COMPACT_DATE_FORMAT),
        valid_long=date_text.matches_format(start, COMPACT_DATETIME_FORMAT),
        valid_short_delimited=date_text.matches_format(digits, COMPACT_DATE_FORMAT),
        valid_long_delimited=date_text.matches_format(digits, COMPACT_DATETIME_FORMAT),
        valid_hour=date_text.is_hour(col("hour_text")),
        valid_minute=date_text.is_minute_or_second(col("minute_text")),
    )


def short_date_normalize(
    spark: SparkSession, data_dir: str, delimiter: str = "-"
) -> DataFrame:
    """Normalize ``start_text`` two ways: stripping hyphens and slashes, or only ``delimiter``."""
    start = col("start_text")
    return _select_voucher_columns(
        spark,
        data_dir,
        short_text=date_text.to_short(start),
        short_date=date_text.parse_delimited(start),
        hyphen_date=date_text.parse_delimited(start, delimiter),
    )


def date_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``start_text`` from compact to ISO and Chinese formats, and from ISO to compact."""
    start = col("start_text")
    return _select_voucher_columns(
        spark,
        data_dir,
        web_text=date_text.convert(start, COMPACT_DATE_FORMAT, ISO_DATE_FORMAT),
        chinese_text=date_text.convert(start, COMPACT_DATE_FORMAT, CHINESE_DATE_FORMAT),
        short_text=date_text.convert(start, ISO_DATE_FORMAT, COMPACT_DATE_FORMAT),
    )


def datetime_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the start and end strings to end in ``.0``, replacing placeholders with null."""
    return _select_voucher_columns(
        spark,
        data_dir,
        start_fixed=date_text.with_zero_suffix(col("start_text")),
        end_fixed=date_text.with_zero_suffix(col("end_text")),
    )


def epoch_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert numeric and string epoch milliseconds to timestamps and formatted strings."""
    used_at = date_math.from_millis(col("used_ms"))
    return _select_voucher_columns(
        spark,
        data_dir,
        used_at=used_at,
        used_text=date_text.format_timestamp(used_at, MILLISECOND_FORMAT),
        from_text=date_text.format_epoch_text(col("epoch_text"), MILLISECOND_FORMAT),
    )


def date_format_family(
    spark: SparkSession, data_dir: str, custom: str = date_text.MINUTE_FORMAT
) -> DataFrame:
    """Format ``issued_at`` with each standard pattern and a ``custom`` pattern."""
    formats = {
        "short_text": COMPACT_DATE_FORMAT,
        "long_text": COMPACT_DATETIME_FORMAT,
        "web_text": ISO_DATE_FORMAT,
        "time_text": date_text.COMPACT_TIME_FORMAT,
        "month_text": date_text.COMPACT_MONTH_FORMAT,
        "second_text": date_text.SECOND_FORMAT,
        "full_text": MILLISECOND_FORMAT,
        "chinese_text": CHINESE_DATE_FORMAT,
        "email_text": date_text.EMAIL_FORMAT,
        "sms_text": date_text.SMS_FORMAT,
        "custom_text": custom,
    }
    issued_at = col("issued_at")
    formatted = {
        name: date_text.format_timestamp(issued_at, fmt)
        for name, fmt in formats.items()
    }
    return _select_voucher_columns(spark, data_dir, **formatted)


def date_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate ``issued_at`` to the minute, hour, day and month."""
    truncated = {
        f"{unit}_start": date_math.truncate(col("issued_at"), unit)
        for unit in ("minute", "hour", "day", "month")
    }
    return _select_voucher_columns(
        spark,
        data_dir,
        **truncated,
        first_day_short=date_text.format_timestamp(
            truncated["month_start"], COMPACT_DATE_FORMAT
        ),
        first_day_web=date_text.format_timestamp(
            truncated["month_start"], ISO_DATE_FORMAT
        ),
    )


def date_shift(spark: SparkSession, data_dir: str, **spans: timedelta) -> DataFrame:
    """Shift ``issued_at`` by seconds, minutes, hours and days; ``spans`` overrides the offsets."""
    issued_at = col("issued_at")
    shifted = {
        name: date_math.shift(issued_at, offset)
        for name, offset in (_SHIFTS | spans).items()
    }
    return _select_voucher_columns(spark, data_dir, **shifted)


def date_text_shift(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    as_of: datetime = DEFAULT_UPDATE_TIME,
) -> DataFrame:
    """Shift a compact start date by +1, -1 and ``-days`` days; the last falls back to ``as_of``."""
    start = col("start_text")
    return _select_voucher_columns(
        spark,
        data_dir,
        tomorrow_text=date_text.shift_days(start, 1),
        yesterday_text=date_text.shift_days(start, -1),
        days_before_text=date_text.shift_days(start, -days, fallback=as_of),
    )


def date_diff(
    spark: SparkSession, data_dir: str, template: str = "dd天hh小时mm分钟"
) -> DataFrame:
    """Return the duration from issue to expiry, in whole units and formatted with ``template``."""
    duration_ms = date_math.millis_between(col("issued_at"), col("expires_at"))
    return _select_voucher_columns(
        spark,
        data_dir,
        diff_ms=duration_ms,
        diff_seconds=date_math.to_whole_units(duration_ms, date_math.SECOND_MS),
        diff_minutes=date_math.to_whole_units(duration_ms, date_math.MINUTE_MS),
        diff_days=date_math.to_whole_units(duration_ms, date_math.DAY_MS),
        range_text=date_display.format_duration(duration_ms, template),
    )


def date_compare(
    spark: SparkSession, data_dir: str, layout: str = COMPACT_DATE_FORMAT
) -> DataFrame:
    """Check whether each date range ends on or after its start, for strings and timestamps."""
    start = col("start_text")
    end = col("end_text")
    issued_at = col("issued_at")
    expires_at = col("expires_at")
    return _select_voucher_columns(
        spark,
        data_dir,
        end_not_before_start=date_text.is_not_before(end, start),
        short_not_before_start=date_text.is_not_before(end, start, layout),
        valid_range=date_math.is_valid_range(issued_at, expires_at),
        valid_or_equal=date_math.is_valid_range(
            issued_at, expires_at, allow_equal=True
        ),
    )


def recency_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = _AS_OF,
    interval: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return recency flags, days since use and days until expiry, relative to ``as_of``."""
    used_ms = col("used_ms")
    return _select_voucher_columns(
        spark,
        data_dir,
        is_today=date_math.is_on_day(used_ms, as_of),
        is_yesterday=date_math.is_on_day(used_ms, as_of, -1),
        is_tomorrow=date_math.is_on_day(used_ms, as_of, 1),
        older_than_interval=date_math.is_older_than(used_ms, as_of, interval),
        days_past=date_math.days_since(used_ms, as_of),
        days_left=date_math.days_until(date_math.to_millis(col("expires_at")), as_of),
    )


def humanize_time(
    spark: SparkSession, data_dir: str, as_of: datetime = _AS_OF
) -> DataFrame:
    """Format the time until expiry and the time since use as human-readable strings."""
    return _select_voucher_columns(
        spark,
        data_dir,
        left_text=date_display.format_time_remaining(
            date_math.to_millis(col("expires_at")), as_of
        ),
        passed_text=date_display.format_time_ago(col("used_ms"), as_of),
    )


def _select_voucher_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    vouchers = InputTables(spark, data_dir).table("vouchers")
    return vouchers.select(
        "voucher_id", *(column.alias(name) for name, column in columns.items())
    )
