"""Tests for stream health metrics and alerts."""

from dataclasses import replace
from datetime import timedelta

import pytest

from lakemirror.functions.date_math import DAY_MS, millis_of
from lakemirror.model import LOG_START, TableName
from lakemirror.operators import monitoring
from lakemirror.operators.events import CHANGE_OPS, row_events
from lakemirror.operators.keys import keyed_events
from lakemirror.operators.volume_baseline import volume_alerts
from lakemirror.streaming.monitors import StreamMonitors
from tests.builders import (
    START_TIME,
    Event,
    make_column_catalog,
    create,
    delete,
    make_message_df,
    read,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.one_by_one import ITEM, ITEM_CATALOG

_TABLES = [ITEM.table, TableName("shop", "quiet")]


def _make_changes_df(spark, log):
    return row_events(make_message_df(spark, log), CHANGE_OPS)


@pytest.fixture
def monitors(spark, tmp_path):
    return StreamMonitors(spark, str(tmp_path / "monitors"))


def test_progress_does_not_double_count(monitors, landing, crashing_run):
    landing.add(
        create(1, {}, commit_ms=9),
        make_schema_event(2, "DROP DATABASE shop", table="shop"),
    )
    landing.add(create(1, {}, commit_ms=3), "{}")
    monitors.track_progress(landing.stream(), crashing_run)
    assert collect_sorted_rows(monitors.progress.read()) == [
        ("shop", "", "ddl", 1, 0),
        ("shop", "item", "c", 2, 9),
    ]


def test_event_log_alerts_on_unsupported_and_unparsable_events(
    monitors, landing, crashing_run
):
    unrouted_event = Event("t", 7, table="a.b")
    landing.add(
        create(1, {}),
        read({}),
        Event("t", 2),
        make_schema_event(3, "ALTER TABLE item DROP x"),
    )
    landing.add(
        delete(4, {}), Event("U", 5), Event(None, 6, history="{"), unrouted_event
    )
    monitors.log_events(landing.stream(), _TABLES, crashing_run)

    alert_counts = {"unsupported": 2, "ddl_other": 1, "ddl_unreadable": 1}
    non_alert_counts = {
        "upsert": 1,
        "read_ignored": 1,
        "delete_ignored": 1,
        "unrouted": 1,
    }
    assert (
        dict(collect_sorted_rows(monitors.event_alerts(), "action", "messages"))
        == alert_counts
    )
    assert (
        dict(collect_sorted_rows(monitors.event_log.read(), "action", "messages"))
        == alert_counts | non_alert_counts
    )


def test_lag_alert_clears_after_enough_on_time_events(monitors, landing, crashing_run):
    on_time_event = update(
        1,
        {},
        commit_ms=millis_of(START_TIME),
        received_at=START_TIME + timedelta(minutes=3),
    )
    landing.add(replace(on_time_event, received_at=START_TIME + timedelta(days=7)))
    landing.add(on_time_event, on_time_event, on_time_event)
    monitors.watch_lag(landing.stream(), _TABLES, timedelta(minutes=3), crashing_run)

    assert collect_sorted_rows(monitors.lag.read(version=2), "alert") == [(True,)]
    assert collect_sorted_rows(monitors.lag.read()) == [
        ("shop", "item", START_TIME, 4, 1, 7 * DAY_MS, False)
    ]


def test_table_position_lag_is_relative_to_latest_change_across_all_tables(spark):
    log = [
        update(900, {}, file_no=999_999, commit_ms=20),
        update(4, {}, file_no=1_000_000, commit_ms=10),
        update(5, {}, table="not.listed", commit_ms=70),
    ]
    assert collect_sorted_rows(
        monitoring.table_positions(_make_changes_df(spark, log), _TABLES)
    ) == [
        ("shop", "item", 1_000_000, 4, 0, 10, 60),
        ("shop", "quiet", None, None, None, None, None),
    ]
    assert monitoring.log_end_position(make_message_df(spark, log)) == (1_000_000, 4, 1)
    assert monitoring.log_end_position(make_message_df(spark, ["{}"])) == LOG_START


def test_inactivity_gaps_extend_to_log_boundaries(spark):
    log = [update(1, {}, commit_ms=commit_ms) for commit_ms in (11, 21, 21, 32, 33)]
    log += [
        update(1, {}, table="not.listed", commit_ms=commit_ms) for commit_ms in (0, 50)
    ]
    max_gap = timedelta(milliseconds=10)
    assert collect_sorted_rows(
        monitoring.silences(_make_changes_df(spark, log), _TABLES, max_gap).drop("db")
    ) == [
        ("item", 0, 11, 11, False),
        ("item", 21, 32, 11, False),
        ("item", 33, 50, 17, True),
        ("quiet", 0, 50, 50, True),
    ]
    closed_gaps_df = monitoring.silences(
        _make_changes_df(spark, log[2:4]), [ITEM.table], max_gap
    )
    assert collect_sorted_rows(closed_gaps_df, "ongoing") == [(False,)]
    assert monitoring.silences(_make_changes_df(spark, []), _TABLES, max_gap).isEmpty()


def test_hottest_keys_count_distinct_changes(spark):
    log = [update(pos, {"id": key}) for pos, key in enumerate([5, 5, 9, 10])]
    messages_df = make_message_df(spark, [*log, log[2]])
    events_df = keyed_events(
        messages_df, make_column_catalog(spark, ITEM_CATALOG), CHANGE_OPS
    )
    assert collect_sorted_rows(
        monitoring.hottest_keys(events_df, top=2).drop("db", "tbl")
    ) == [
        (1, "5", 2, 0.5),
        (2, "10", 1, 0.25),
    ]


def test_volume_baseline_has_no_lookahead_bias(spark):
    def collect_alerts(hourly_counts):
        log = [
            update(
                1000 * hour + i,
                {},
                commit_ms=millis_of(START_TIME + timedelta(hours=hour)),
            )
            for hour, count in enumerate(hourly_counts)
            for i in range(count)
        ]
        period_bounds = (START_TIME + timedelta(days=days) for days in (0, 3, 4))
        return collect_sorted_rows(
            volume_alerts(_make_changes_df(spark, log), *period_bounds).drop(
                "db", "tbl", "actual"
            )
        )

    steady_rows = collect_alerts([2] * 96)
    spike_rows = collect_alerts([2] * 72 + [90])
    assert [row[:2] for row in steady_rows] == [row[:2] for row in spike_rows]
    assert [hour for hour, _, alert in steady_rows + spike_rows if alert] == [
        START_TIME + timedelta(days=3)
    ]
