"""Tests for row history operators, checked against a sequential replay of the change log."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import pytest

from lakemirror.functions.date_math import millis_of
from lakemirror.model import DeleteMode
from lakemirror.operators import row_history
from lakemirror.operators.arrivals import late_arrivals, with_arrival_chunk
from lakemirror.operators.cells import replay_events
from lakemirror.operators.compaction import select_retained_messages
from lakemirror.operators.events import ALL_OPS, BOTH_IMAGES, CHANGE_OPS
from lakemirror.operators.key_moves import resolve_key_chains, find_key_changes
from lakemirror.operators.keys import keyed_events, target_events
from tests.builders import (
    START_TIME,
    make_column_catalog,
    create,
    delete,
    in_order,
    make_message_df,
    read,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.one_by_one import (
    ITEM,
    ITEM_CATALOG,
    expected_items,
    deduplicate_and_sort_events,
    get_event_key,
    generate_random_log,
)


def _keyed(spark, log, ops=ALL_OPS):
    columns = make_column_catalog(spark, ITEM_CATALOG)
    return keyed_events(make_message_df(spark, log), columns, ops, images=BOTH_IMAGES)


def _group_changes_by_key(log):
    by_key = defaultdict(list)
    for msg_id, event in deduplicate_and_sort_events(log):
        if event.op != "r":
            by_key[get_event_key(event)].append((msg_id, event))
    return by_key


def _cells_of(rows):
    names = ("id", "name", "stock")
    cells = (
        (row[0], name, value)
        for row in rows
        for name, value in zip(names, row, strict=True)
    )
    return sorted(
        (str(key), name, str(value)) for key, name, value in cells if value is not None
    )


def test_latest_changes_orders_log_positions_numerically(spark):
    log = [
        delete(4, {"id": 1}, file_no=1_000_000),
        update(900, {"id": 1}, file_no=999_999),
        read({"id": 1}),
        update(5, {"id": None}),
    ]
    assert collect_sorted_rows(row_history.latest_changes(_keyed(spark, log))) == [
        ("shop", "item", "1", 1, "d", 1_000_000, 4, 0)
    ]


def test_version_numbers_continue_after_deletes(spark):
    log, expected = generate_random_log(seed=4), []
    for key, changes in _group_changes_by_key(log).items():
        events = [event for _, event in changes]
        ends = [*((event.commit_ms, event.op) for event in events[1:]), (None, None)]
        upserts = [
            (event, end)
            for event, end in zip(events, ends, strict=True)
            if event.op != "d"
        ]
        for version, (event, end) in enumerate(upserts, start=1):
            values = (event.after.get("name"), event.after.get("stock"))
            expected.append((key, version, *values, event.commit_ms, *end))
    events = target_events(make_message_df(spark, log), ITEM, CHANGE_OPS)
    assert collect_sorted_rows(row_history.row_versions(events, ITEM)) == in_order(
        expected
    )


def test_computes_daily_net_change_per_key(spark):
    net_ops = {(True, True): "update", (True, False): "delete", (False, True): "insert"}
    log = generate_random_log(seed=5, changes=150)
    expected = []
    for key, changes in _group_changes_by_key(log).items():
        (_, first), (last_id, last) = changes[0], changes[-1]
        net_op = net_ops.get((first.op != "c", last.op != "d"), "transient")
        expected.append((str(key), date(1970, 1, 1), net_op, len(changes), last_id))
    daily_changes = row_history.net_changes_by_day(_keyed(spark, log, CHANGE_OPS))
    assert collect_sorted_rows(daily_changes.drop("db", "tbl")) == in_order(expected)


def test_audit_distinguishes_unknown_from_null_old_values(spark):
    log = [
        update(
            1, {"id": 1, "name": "null", "stock": None}, before={"ID": 1, "NAME": None}
        ),
        update(2, {"id": 1, "name": None}, before={"id": 1, "name": None}),
        update(3, {"id": 1}),
    ]
    audit_df = row_history.changed_columns(_keyed(spark, log * 2))
    assert collect_sorted_rows(
        audit_df, "msg_id", "column_name", "old_known", "old_text", "new_text"
    ) == [
        (1, "name", True, None, "null"),
        (1, "stock", False, None, None),
        (3, "id", False, None, "1"),
    ]


def test_detects_missing_change_events(spark):
    log = [
        read({"id": 1, "stock": 1}),
        update(
            1,
            {"id": 1, "stock": 2},
            before={"id": 1, "stock": 1, "name": "a"},
            file_no=1,
        ),
        update(1, {"id": 1, "stock": 4}, before={"id": 1, "stock": None}, file_no=2),
        create(2, {"id": 1}, file_no=2),
        delete(1, {"id": 1}, file_no=5),
        update(1, {"id": 1}, file_no=6),
        delete(2, {"id": 2}),
    ]
    findings = row_history.lost_changes(_keyed(spark, log * 2))
    assert collect_sorted_rows(findings, "msg_id", "previous_msg_id", "finding") == [
        (3, 2, "missing_update"),
        (4, 3, "missing_delete"),
        (6, 5, "missing_create"),
    ]


@pytest.mark.parametrize("in_bursts", [False, True])
def test_detects_late_arrivals(spark, monkeypatch, in_bursts):
    monkeypatch.setattr("lakemirror.operators.arrivals._CHUNK_MESSAGE_BITS", 4)
    rng = random.Random(6)

    def with_arrival_metadata(event):
        offset_seconds = rng.choice(
            [70, 90, rng.randrange(300)] if in_bursts else range(300)
        )
        received_at = START_TIME + timedelta(seconds=offset_seconds)
        return replace(
            event, msg_key=str(get_event_key(event)), received_at=received_at
        )

    log = [with_arrival_metadata(event) for event in generate_random_log(seed=6)]
    latest_by_key, expected = {}, []
    for msg_id, event in sorted(
        enumerate(log, start=1), key=lambda entry: entry[1].received_at
    ):
        latest_id, latest_event = latest_by_key.get(event.msg_key, (msg_id, event))
        if latest_event.position > event.position:
            expected.append(
                (
                    msg_id,
                    latest_id,
                    millis_of(event.received_at - latest_event.received_at),
                )
            )
        elif (event.position, msg_id) >= (latest_event.position, latest_id):
            latest_by_key[event.msg_key] = (msg_id, event)
    late_df = late_arrivals(make_message_df(spark, [*log, read({"id": 0})]))
    assert collect_sorted_rows(late_df, "msg_id", "newer_msg_id", "late_ms") == sorted(
        expected
    )


@pytest.mark.parametrize(("times", "each"), [(1, 50_000), (150, 10_000)])
def test_messages_with_same_arrival_time_are_split_into_chunks(spark, times, each):
    messages = spark.range(times * each).selectExpr(
        "id as msg_id", f"id div {each} as received_ms"
    )
    chunk_sizes = with_arrival_chunk(messages, messages).groupBy("chunk").count()
    assert collect_sorted_rows(chunk_sizes, "max(count)") == [(4096,)]


def test_key_change_chains_resolve_to_final_key(spark):
    rng = random.Random(7)
    key_changes = [(0, 1), (1, 0), *(rng.sample(range(6), 2) for _ in range(70))]
    log, expected = [], []
    for i, (old_key, new_key) in enumerate(key_changes):
        position = {"pos": i, "file_no": 1 + i // 10}
        log += [
            delete(before={"id": old_key}, **position),
            create(after={"id": new_key}, **position),
        ]
        final_key, hops = new_key, 1
        for later_old_key, later_new_key in key_changes[i + 1 :]:
            if later_old_key == final_key:
                final_key, hops = later_new_key, hops + 1
        expected.append((i, str(old_key), str(new_key), str(final_key), hops))
    ignored_events = [delete(500, {"id": 1}), create(500, {"id": 1})]
    ignored_events += [
        delete(501, {"id": 1}),
        create(501, {"id": 2}),
        create(501, {"id": 3}),
    ]

    chains = resolve_key_chains(
        find_key_changes(_keyed(spark, log * 2 + ignored_events))
    )
    assert (
        collect_sorted_rows(chains, "pos", "old_key", "new_key", "final_key", "hops")
        == expected
    )


def test_replayed_cells_match_sequential_replay_with_deletes(spark):
    log = generate_random_log(seed=8)
    cells = collect_sorted_rows(
        replay_events(_keyed(spark, log)), "row_key", "column_name", "text"
    )
    assert cells == _cells_of(expected_items(log, DeleteMode.APPLY))


def test_compacted_log_rebuilds_the_same_rows(spark):
    changes = generate_random_log(seed=9)
    columns = make_column_catalog(spark, ITEM_CATALOG)
    log = (
        changes
        + [make_schema_event(1, "TRUNCATE item"), create(2, {"name": "no key"}), "{"]
        * 2
    )
    retained_rows = collect_sorted_rows(
        select_retained_messages(make_message_df(spark, log), columns)
    )
    compacted_log = [log[msg_id - 1] for msg_id, _ in retained_rows]

    assert retained_rows[-2:] == [
        (len(changes) + 1, "schema"),
        (len(changes) + 2, "keyless"),
    ]
    assert len(compacted_log) < len(changes) / 3
    assert expected_items(compacted_log[:-2], DeleteMode.APPLY) == expected_items(
        changes, DeleteMode.APPLY
    )
    assert select_retained_messages(
        make_message_df(spark, compacted_log), columns
    ).count() == len(compacted_log)
