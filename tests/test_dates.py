"""Tests for date parsing, formatting, arithmetic and display strings."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, struct

from lakemirror.frames import create_local_df
from lakemirror.functions import date_display, date_math, date_text
from lakemirror.jobs.date_cleaning import clean_dates
from tests.builders import evaluate_expression, collect_sorted_rows

# This time falls in the daylight saving gap of the test session's time zone.
_IN_DST_GAP = datetime(2024, 3, 10, 2, 30, 15, 120_000)
_NEW_YEAR = datetime(2024, 1, 1, 0, 30)
_TIMESTAMPS = [
    _IN_DST_GAP,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999_000),
]
_STRFTIME_FORMATS = {
    date_text.COMPACT_DATE_FORMAT: "%Y%m%d",
    date_text.COMPACT_DATETIME_FORMAT: "%Y%m%d%H%M%S",
    date_text.MINUTE_FORMAT: "%Y-%m-%d %H:%M",
    date_text.ZERO_FRACTION_FORMAT: "%Y-%m-%d %H:%M:%S.0",
    date_text.EMAIL_FORMAT: "%Y年%m月%d日%H:%M:%S",
    "dd.MM.yyyy": "%d.%m.%Y",
}


@pytest.fixture
def value(spark):
    return col("value")


def _evaluate_before_new_year(spark, offsets, expression):
    """Evaluate ``expression`` on the epoch milliseconds of ``_NEW_YEAR`` minus each offset."""
    millis_by_offset = {
        offset: date_math.millis_of(_NEW_YEAR - offset) for offset in offsets
    }
    results = evaluate_expression(
        spark, millis_by_offset.values(), expression, "bigint"
    )
    return {offset: results[millis] for offset, millis in millis_by_offset.items()}


@pytest.mark.parametrize(("layout", "codes"), _STRFTIME_FORMATS.items())
def test_format_and_parse_match_python(spark, value, layout, codes):
    formatted = {timestamp: timestamp.strftime(codes) for timestamp in _TIMESTAMPS}
    assert (
        evaluate_expression(
            spark, formatted, date_text.format_timestamp(value, layout), "timestamp_ntz"
        )
        == formatted
    )
    parsed = {text: datetime.strptime(text, codes) for text in formatted.values()}
    assert evaluate_expression(spark, parsed, date_text.parse(value, layout)) == parsed


def test_fractional_seconds_are_zero_padded(spark, value):
    expected = {
        timestamp: timestamp.isoformat(" ", "milliseconds") for timestamp in _TIMESTAMPS
    }
    formatted = date_text.format_timestamp(value, date_text.MILLISECOND_FORMAT)
    assert evaluate_expression(spark, expected, formatted, "timestamp_ntz") == expected


def test_other_formats_fall_back_to_formatter(spark, value):
    expected = {
        "5 Jan 2024": datetime(2024, 1, 5),
        "05 Jan 2024": None,
        "32 Jan 2024": None,
    }
    assert (
        evaluate_expression(spark, expected, date_text.parse(value, "d MMM yyyy"))
        == expected
    )


def test_matches_format_accepts_only_valid_dates(spark, value):
    invalid = [
        "20230229",
        "00000101",
        "20241301",
        "2024011",
        "202401011",
        "+2024011",
        "20240101\n",
    ]
    invalid += [" 20240101", "２０２４０１０１", "", None]
    expected = dict.fromkeys(invalid, False) | {
        "20240229": True,
        "00010101": True,
        "99991231": True,
    }
    assert (
        evaluate_expression(
            spark,
            expected,
            date_text.matches_format(value, date_text.COMPACT_DATE_FORMAT),
        )
        == expected
    )


def test_precision_is_inferred_from_input(spark, value):
    expected = {
        "2024-01-05": (datetime(2024, 1, 5), "day"),
        "2024-01-05 07": (datetime(2024, 1, 5, 7), "hour"),
        "2024-01-05 07:08": (datetime(2024, 1, 5, 7, 8), "minute"),
        "2024-01-05 07:08:09": (datetime(2024, 1, 5, 7, 8, 9), "second"),
        "2024-01-05 07:08:09.9Z": (datetime(2024, 1, 5, 7, 8, 9), "prefix"),
        "2024-01-05 07:08:091": (None, None),
        "2024-01-05 24:00": (None, None),
    }
    assert (
        evaluate_expression(spark, expected, date_text.parse_by_precision(value))
        == expected
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            date_text.is_hour,
            {"0": True, "00023": True, "24": False, "+1": False, None: False},
        ),
        (
            date_text.is_minute_or_second,
            {"59": True, "60": False, "9" * 30: False, "": False},
        ),
        (date_text.to_short, {"2024-01/05": "20240105", "2024-1-5": None, " ": None}),
        (
            date_text.with_zero_suffix,
            {"a": "a.0", "a.0": "a.0", " ": " .0", "NULL": None},
        ),
        (
            partial(
                date_text.convert,
                source=date_text.COMPACT_DATE_FORMAT,
                target=date_text.CHINESE_DATE_FORMAT,
            ),
            {"20240105": "2024年01月05日", "2024-01-05": "", None: ""},
        ),
        (
            partial(date_text.shift_days, days=1),
            {
                "20240228": "20240229",
                "20231231": "20240101",
                "99991231": None,
                "x": None,
            },
        ),
        (
            partial(date_text.shift_days, days=-7, fallback=_NEW_YEAR),
            {"x": "20231225", "00010107": None, "00010108": "00010101"},
        ),
        (
            partial(date_text.format_epoch_text, layout=date_text.ISO_DATE_FORMAT),
            {
                "-1": "1969-12-31",
                "x": "1970-01-01",
                " \t": "",
                None: "",
                "9" * 18: None,
            },
        ),
    ],
)
def test_date_string_functions(spark, value, function, expected):
    assert evaluate_expression(spark, expected, function(value)) == expected


def test_date_arithmetic_ignores_session_time_zone(spark, value):
    one_day = timedelta(days=1)
    results = struct(
        date_math.truncate(value, "hour"),
        date_math.truncate(value, "month"),
        date_math.shift(value, one_day),
        date_math.to_millis(value),
        date_math.from_millis(date_math.to_millis(value)),
    )
    assert evaluate_expression(spark, _TIMESTAMPS, results, "timestamp_ntz") == {
        timestamp: (
            timestamp.replace(minute=0, second=0, microsecond=0),
            datetime(timestamp.year, timestamp.month, 1),
            timestamp + one_day,
            (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
            timestamp,
        )
        for timestamp in _TIMESTAMPS
    }


def test_day_checks_and_differences_across_year_boundary(spark, value):
    results = struct(
        date_math.is_on_day(value, _NEW_YEAR, -1),
        date_math.is_older_than(value, _NEW_YEAR, timedelta(hours=1)),
        date_math.days_since(value, _NEW_YEAR),
        date_math.days_until(value, _NEW_YEAR),
    )
    expected = {
        timedelta(days=-2): (False, False, -1, 2),
        timedelta(minutes=30): (False, False, 0, -1),
        timedelta(hours=1): (True, False, 0, -1),
        timedelta(days=1, minutes=31): (False, True, 1, -1),
    }
    assert _evaluate_before_new_year(spark, expected, results) == expected


def test_format_time_ago_at_unit_boundaries(spark, value):
    expected = {
        timedelta(days=-1): "刚刚",
        timedelta(seconds=300.999): "刚刚",
        timedelta(seconds=301): "5分钟前",
        timedelta(hours=1): "60分钟前",
        timedelta(days=1): "24小时前",
        timedelta(days=2): "昨天",
        timedelta(days=2, seconds=1): "2023-12-30",
    }
    time_ago = date_display.format_time_ago(value, _NEW_YEAR)
    assert _evaluate_before_new_year(spark, expected, time_ago) == expected


def test_format_time_remaining_uses_largest_unit(spark, value):
    text_by_seconds = {
        -5: "0",
        0.999: "0",
        59: "59秒",
        60: "1分钟",
        86_399: "23小时",
        200_000: "2天",
    }
    expected = {
        timedelta(seconds=-seconds): text for seconds, text in text_by_seconds.items()
    }
    time_remaining = date_display.format_time_remaining(value, _NEW_YEAR)
    assert _evaluate_before_new_year(spark, expected, time_remaining) == expected


def test_format_duration(spark, value):
    expected = {
        90_061_000: "1d 1h 1m",
        59_999: "0d 0h 0m",
        -90_061_000: "0d 0h 0m",
        None: None,
    }
    formatted = date_display.format_duration(value, "ddd hhh mmm")
    assert evaluate_expression(spark, expected, formatted, "bigint") == expected


def test_clean_dates_quarantines_invalid_rows(spark, tmp_path):
    date_ranges = [
        ("20240105", "2024/01/05"),
        ("2024-01-06", "2024-01-05 10:00:00.0"),
        ("2024-02-30", "2024-03-01"),
        ("Null", "junk"),
    ]
    input_df = create_local_df(spark, date_ranges, "opens string, closes string")
    table = clean_dates(input_df, "opens", "closes", str(tmp_path))

    expected_date = datetime(2024, 1, 5)
    assert collect_sorted_rows(table.read(partitions=["clean"])) == [
        (*date_ranges[0], expected_date, expected_date, "ok")
    ]
    assert collect_sorted_rows(
        table.read(partitions=["quarantine"]), "opens", "outcome"
    ) == [
        ("2024-01-06", "reversed"),
        ("2024-02-30", "unparsable"),
        ("Null", "missing"),
    ]
