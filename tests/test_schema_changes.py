"""Tests for schema evolution from logged schema events, and for audits of row values."""

from itertools import pairwise

from lakemirror.operators import schema_changes, value_audits
from lakemirror.operators.events import row_events
from tests.builders import (
    make_column_catalog,
    create,
    make_message_df,
    read,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.one_by_one import (
    ITEM_CATALOG,
    deduplicate_and_sort_events,
    generate_random_log,
)


def test_added_column_keeps_its_first_type(spark):
    log = [
        make_schema_event(30, "ALTER TABLE item ADD tier TEXT, ADD last BIGINT"),
        make_schema_event(20, "ALTER TABLE item DROP tier"),
        make_schema_event(
            10, "ALTER TABLE item ADD (TIER INT, Name INT, data_update_time INT)"
        ),
        make_schema_event(10, "ALTER TABLE trail ADD x INT", table="ops.trail"),
    ]
    columns = make_column_catalog(spark, ITEM_CATALOG | {"ops.trail": "line text"})
    additions = schema_changes.logged_additions(make_message_df(spark, log * 2))
    assert collect_sorted_rows(
        schema_changes.evolved_columns(columns, additions).drop("db", "tbl")
    ) == [
        (1, "id", "bigint", True, "catalog"),
        (2, "name", "string", False, "catalog"),
        (3, "stock", "int", False, "catalog"),
        (4, "data_update_time", "string", False, "stamp"),
        (5, "tier", "int", False, "added"),
        (6, "last", "bigint", False, "added"),
    ]


def test_schema_history_counts_row_events_per_version(spark):
    starts = [(999_998, 5), (999_998, 6), (1_000_001, 500_000_001)]
    schema_events = [
        make_schema_event(pos, "?", "ID BIGINT, x INT", file_no=file_no)
        for file_no, pos in starts
    ]
    changes = generate_random_log(seed=3)
    positions = [event.position for _, event in deduplicate_and_sort_events(changes)]
    expected = [
        (
            version,
            version,
            "id:bigint,x:int",
            "id",
            sum(start < pos < end for pos in positions),
        )
        for version, (start, end) in enumerate(
            pairwise([*starts, (2_000_000, 0)]), start=1
        )
    ]
    log = [
        *schema_events,
        *changes,
        schema_events[0],
        make_schema_event(7, "TRUNCATE item", file_no=999_999),
    ]
    history_df = schema_changes.schema_history(make_message_df(spark, log))
    assert collect_sorted_rows(history_df.drop("db", "tbl")) == expected


def test_unapplied_changes_uses_latest_logged_schema(spark):
    log = [
        make_schema_event(20, "?", "ID BIGINT UNSIGNED, stock BIGINT, extra INT"),
        make_schema_event(10, "?", "id INT, name TEXT, stock INT"),
        make_schema_event(30, "TRUNCATE item"),
    ]
    columns = make_column_catalog(spark, ITEM_CATALOG)
    findings = schema_changes.unapplied_changes(make_message_df(spark, log), columns)
    assert collect_sorted_rows(findings.drop("db", "tbl")) == [
        ("name", "gone", "text", None),
        ("stock", "retyped", "int", "bigint"),
    ]


def test_unknown_columns_excludes_catalog_and_added_columns(spark):
    log = [
        update(9, {"id": 1, "Renamed": "x", "tier": 1}),
        update(8, {"id": 1, "renamed": None}),
        update(8, {"id": 1, "renamed": None}),
        make_schema_event(
            20, "ALTER TABLE item ADD tier INT, CHANGE name renamed TEXT"
        ),
        create(1, {"anything": 1}, table="not.catalogued"),
    ]
    messages = make_message_df(spark, log)
    unknown_df = value_audits.unknown_columns(
        row_events(messages),
        make_column_catalog(spark, ITEM_CATALOG),
        schema_changes.logged_additions(messages),
    )
    assert collect_sorted_rows(unknown_df) == [("shop", "item", "renamed", 2, 1, 2)]


def test_conversion_failures_distinguishes_malformed_from_out_of_range(spark):
    stock_values = [1, None, 2**31, "many", "1.5"]
    log = [
        read({"id": row_id, "stock": stock})
        for row_id, stock in enumerate(stock_values)
    ]
    events = row_events(make_message_df(spark, log * 2))
    failures = value_audits.conversion_failures(
        events, make_column_catalog(spark, ITEM_CATALOG)
    )
    assert collect_sorted_rows(failures) == [("shop", "item", "stock", "int", 4, 2, 1)]


def test_profiles_timestamp_formats(spark):
    timestamps = [1704067200999, "0000000001000", 1704067200, None, "soon"]
    log = [read({"id": row_id, "Pay_Time": ts}) for row_id, ts in enumerate(timestamps)]
    profile_df = value_audits.time_forms(row_events(make_message_df(spark, log * 2)))
    assert collect_sorted_rows(profile_df.drop("db", "tbl")) == [
        ("pay_time", 1, 2, 1, 1, "1970-01-01 00:00:01", "2024-01-01 00:00:00", True)
    ]
