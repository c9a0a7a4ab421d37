"""Parse, validate and format date strings.

Parsing is strict: a string must match the format exactly, with ASCII digits and no trimming, and
represent a valid timestamp in the years 0001 to 9999. Out-of-range fields do not roll over, and
invalid input never fails a job.

Formats built from ``yyyy MM dd HH mm ss SSS`` use substring operations, which are faster than a
formatter and independent of the session time zone. Any other Spark datetime pattern falls back
to Spark's formatter; use those with the session time zone set to UTC.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    greatest,
    length,
    lit,
    regexp_extract,
    rpad,
    struct,
    substring,
    translate,
    try_to_timestamp,
    when,
)

from lakemirror.functions.conversion import INTEGER_PATTERN
from lakemirror.functions.date_math import (
    DAY_MS,
    from_millis,
    is_valid_range,
    millis_of,
    to_millis,
)

# Standard datetime formats.
COMPACT_DATE_FORMAT = "yyyyMMdd"
COMPACT_DATETIME_FORMAT = "yyyyMMddHHmmss"
COMPACT_MONTH_FORMAT = "yyyyMM"
COMPACT_TIME_FORMAT = "HHmmss"
SLASH_DATE_FORMAT = "yyyy/MM/dd"
ISO_DATE_FORMAT = "yyyy-MM-dd"
HOUR_FORMAT = "yyyy-MM-dd HH"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
ZERO_FRACTION_FORMAT = "yyyy-MM-dd HH:mm:ss.0"
MILLISECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
CHINESE_DATE_FORMAT = "yyyy年MM月dd日"
EMAIL_FORMAT = "yyyy年MM月dd日HH:mm:ss"
SMS_FORMAT = "MM月dd日HH:mm"

PRECISIONS = {
    "second": SECOND_FORMAT,
    "minute": MINUTE_FORMAT,
    "hour": HOUR_FORMAT,
    "day": ISO_DATE_FORMAT,
}

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
}
# Defaults for fields missing from the input, in MILLISECOND_FORMAT.
_DEFAULT_TIMESTAMP = "1970-01-01 00:00:00.000"


def format_timestamp(timestamp: Column, layout: str) -> Column:
    """Format a timestamp, truncating to the precision of ``layout``. Nulls are preserved."""
    if not _is_fixed_width(layout):
        return date_format(timestamp, layout)
    text = timestamp.cast("string")
    if "SSS" in layout:
        text = rpad(
            rpad(text, greatest(length(text), lit(20)), "."),
            len(MILLISECOND_FORMAT),
            "0",
        )
    return _reformat(text, MILLISECOND_FORMAT, layout)


def parse(text: Column, layout: str) -> Column:
    """Parse ``text`` as a timestamp; null if it does not match ``layout``."""
    if not _is_fixed_width(layout):
        timestamp = try_to_timestamp(text, lit(layout))
        return when(
            date_format(timestamp, layout) == text, timestamp.cast("timestamp_ntz")
        )
    pattern = "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token)
        for token in _tokenize_format(layout)
    )
    normalized = when(
        text.rlike(rf"\A{pattern}\z"), _reformat(text, layout, MILLISECOND_FORMAT)
    )
    return normalized.try_cast("timestamp_ntz")


def parse_any(text: Column, layouts: Iterable[str]) -> Column:
    """Parse ``text`` with the first matching format in ``layouts``; null if none match."""
    return coalesce(*(parse(text, layout) for layout in layouts))


def parse_by_precision(text: Column) -> Column:
    """Parse any of the four ``PRECISIONS`` into a struct of ``parsed_at`` and ``form_used``.

    As a fallback, accept a second-precision timestamp with a suffix that starts with a non-digit,
    such as a fraction or a time zone. In that case ``form_used`` is ``prefix``.
    """
    candidates = {
        precision: parse(text, layout) for precision, layout in PRECISIONS.items()
    }
    prefix = regexp_extract(text, rf"(?s)\A(.{{{len(SECOND_FORMAT)}}})[^0-9]", 1)
    candidates["prefix"] = parse(prefix, SECOND_FORMAT)
    matched_precision = coalesce(
        *(
            when(timestamp.isNotNull(), precision)
            for precision, timestamp in candidates.items()
        )
    )
    return struct(
        coalesce(*candidates.values()).alias("parsed_at"),
        matched_precision.alias("form_used"),
    )


def matches_format(text: Column, layout: str) -> Column:
    """Check whether ``text`` is a valid datetime in ``layout``. Never returns null."""
    return parse(text, layout).isNotNull()


def without(text: Column, delimiters: str) -> Column:
    """Remove all characters in ``delimiters`` from ``text``."""
    return translate(text, delimiters, "")


def parse_delimited(text: Column, delimiters: str = "-/") -> Column:
    """Remove ``delimiters`` and parse the result as a ``yyyyMMdd`` date; null if invalid."""
    return parse(without(text, delimiters), COMPACT_DATE_FORMAT).cast("date")


def to_short(text: Column, delimiters: str = "-/") -> Column:
    """Convert a delimited date string to ``yyyyMMdd``; null if the result is not a valid date."""
    digits = without(text, delimiters)
    return when(matches_format(digits, COMPACT_DATE_FORMAT), digits)


def convert(text: Column, source: str, target: str) -> Column:
    """Reformat ``text`` from ``source`` to ``target``; an empty string if parsing fails."""
    return coalesce(format_timestamp(parse(text, source), target), lit(""))


def shift_days(
    text: Column,
    days: int,
    layout: str = COMPACT_DATE_FORMAT,
    fallback: datetime | None = None,
) -> Column:
    """Add ``days`` to a date string, keeping its format. Invalid input defaults to ``fallback``."""
    millis = to_millis(parse(text, layout))
    if fallback is not None:
        millis = coalesce(millis, lit(millis_of(fallback)))
    return format_timestamp(from_millis(millis + days * DAY_MS), layout)


def is_not_before(text: Column, other: Column, layout: str = ISO_DATE_FORMAT) -> Column:
    """Check whether ``text`` is on or after ``other``; false if either is null or unparsable."""
    return is_valid_range(parse(other, layout), parse(text, layout), allow_equal=True)


def is_hour(text: Column) -> Column:
    """Check whether ``text`` is digits only, with a value from 0 to 23. Never returns null."""
    return _matches(text, r"\A0*(?:1?[0-9]|2[0-3])\z")


def is_minute_or_second(text: Column) -> Column:
    """Check whether ``text`` is digits only, with a value from 0 to 59. Never returns null."""
    return _matches(text, r"\A0*[1-5]?[0-9]\z")


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is null, blank or the placeholder string ``null``."""
    return text.isNull() | text.rlike(r"(?i)\A(?: *|null)\z")


def with_zero_suffix(text: Column) -> Column:
    """Ensure a datetime string ends in ``.0``. Empty strings and ``"null"`` become null."""
    suffixed = when(text.endswith(".0"), text).otherwise(concat(text, lit(".0")))
    return when(~text.rlike(r"(?i)\A(?:null)?\z"), suffixed)


def format_epoch_text(text: Column, layout: str) -> Column:
    """Format a string of epoch milliseconds.

    Blank input returns an empty string, and non-integer input is treated as 0.
    """
    millis = coalesce(
        when(text.rlike(INTEGER_PATTERN), text).try_cast("bigint"), lit(0)
    )
    return when(
        text.rlike(r"\S"), format_timestamp(from_millis(millis), layout)
    ).otherwise("")


def _matches(text: Column, pattern: str) -> Column:
    return text.isNotNull() & text.rlike(pattern)


def _tokenize_format(layout: str) -> list[str]:
    """Split a datetime format into field and literal tokens."""
    return [
        match.group() for match in re.finditer(r"([A-Za-z'])\1*|[^A-Za-z']+", layout)
    ]


def _is_fixed_width(layout: str) -> bool:
    fields = [
        token for token in _tokenize_format(layout) if re.match("[A-Za-z']", token)
    ]
    return bool(fields) and len(fields) == len(_FIELD_PATTERNS.keys() & fields)


def _reformat(text: Column, source: str, target: str) -> Column:
    """Rearrange the fields of ``text`` from the ``source`` format into the ``target`` format."""
    if source.startswith(target):
        return substring(text, 1, len(target))
    if target == MILLISECOND_FORMAT and MILLISECOND_FORMAT.startswith(source):
        return concat(text, lit(_DEFAULT_TIMESTAMP[len(source) :]))

    def render_token(token: str) -> Column:
        if token not in _FIELD_PATTERNS:
            return lit(token)
        if token in source:
            return substring(text, source.index(token) + 1, len(token))
        return lit(_DEFAULT_TIMESTAMP[MILLISECOND_FORMAT.index(token) :][: len(token)])

    return concat(*map(render_token, _tokenize_format(target)))
