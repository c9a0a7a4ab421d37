"""Tests for split, deduplicated, parsed, fanned-out, daily and compacted change log outputs."""

from dataclasses import replace
from datetime import date, timedelta

from lakemirror.functions.date_math import DAY_MS
from lakemirror.jobs import log_outputs
from lakemirror.model import TableName
from lakemirror.operators import row_history, schema_changes
from lakemirror.operators.events import ALL_OPS
from lakemirror.operators.keys import keyed_events
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.sources.change_log import MESSAGE_SCHEMA, stream_lines
from lakemirror.streaming.log_intake import (
    DistinctLog,
    ParsedEventStore,
    count_by_kind,
    split_by_kind,
)
from tests.builders import (
    START_TIME,
    make_column_catalog,
    create,
    make_message_df,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.explain import get_query_plan
from tests.one_by_one import ITEM, ITEM_CATALOG, generate_random_log


def test_split_by_kind_reads_only_new_files_on_rerun(spark, run, tmp_path):
    input_dir = tmp_path / "lines"
    output_path = str(tmp_path / "split")
    input_dir.mkdir()
    dml = create(1, {"id": 1}).payload
    ddl = make_schema_event(2, "DROP DATABASE shop", table="shop").payload
    for filename, lines in {"first": [dml, "", "{}"], "second": [dml, ddl]}.items():
        (input_dir / filename).write_text("\n".join(lines))
        output = split_by_kind(stream_lines(spark, str(input_dir)), output_path, run)

    assert collect_sorted_rows(count_by_kind(output)) == [
        ("broken", "", "", 1),
        ("ddl", "shop", "", 1),
        ("dml", "shop", "item", 2),
        ("other", "", "", 1),
    ]


def test_deduplicates_across_restarts(spark, landing, crashing_run, tmp_path):
    event = create(1, {"id": 1})
    week_before = START_TIME - timedelta(days=7)
    database_event = make_schema_event(2, "DROP DATABASE shop", table="shop")
    landing.add(event, event, create(1, {"id": 2}), "{}", database_event)
    landing.add(replace(event, received_at=week_before), database_event)
    log = DistinctLog(spark, str(tmp_path / "log"))
    log.follow(landing.stream(), crashing_run)

    assert collect_sorted_rows(
        log.deliveries(), "msg_id", "deliveries", "first_received"
    ) == [
        (1, 3, week_before),
        (3, 1, START_TIME + timedelta(seconds=3)),
        (5, 2, START_TIME + timedelta(seconds=5)),
    ]
    expected = [
        (1, event.payload),
        (3, create(1, {"id": 2}).payload),
        (5, database_event.payload),
    ]
    parquet_df = spark.read.parquet(
        f"{log.table.location}/data", recursiveFileLookup=True
    )
    assert (
        collect_sorted_rows(log.read(), "msg_id", "payload")
        == collect_sorted_rows(parquet_df, "msg_id", "payload")
        == expected
    )


def test_operators_read_stored_events_without_parsing(
    spark, landing, crashing_run, tmp_path
):
    next_day = START_TIME + timedelta(days=1)
    log = [
        *generate_random_log(seed=3),
        make_schema_event(1, "ALTER TABLE item ADD x INT", received_at=next_day),
    ]
    landing.add(*log[:100])
    landing.add(*log[100:], "{")
    store = ParsedEventStore(spark, str(tmp_path / "events"))
    store.follow(landing.stream(), crashing_run)

    def get_latest_changes(messages_df):
        catalog = make_column_catalog(spark, ITEM_CATALOG)
        return row_history.latest_changes(
            keyed_events(messages_df, catalog, ALL_OPS, [ITEM.table])
        )

    for operator in (get_latest_changes, schema_changes.logged_additions):
        assert collect_sorted_rows(operator(store.read())) == collect_sorted_rows(
            operator(make_message_df(spark, log))
        )
    assert collect_sorted_rows(store.read([next_day.date()]), "kind") == [("ddl",)]
    query_plan = get_query_plan(get_latest_changes(store.read()), "formatted")
    assert "from_json" not in query_plan
    assert "EqualTo(tbl,item)" in query_plan


def test_each_route_contains_only_its_own_messages(spark, tmp_path):
    tables = [TableName("a-b", "c"), TableName("a", "b-c"), TableName("shop", "item")]
    log = [create(1, {"id": 1}, table=str(table)) for table in [*tables, "not.listed"]]
    messages_df = make_message_df(spark, log)
    routes = log_outputs.fan_out(messages_df, tables, str(tmp_path / "routes"))
    unrouted = log_outputs.store_unrouted(
        messages_df, tables, str(tmp_path / "unrouted")
    )

    output_dfs = [
        *(log_outputs.read_route(routes, table) for table in tables),
        unrouted.read(),
    ]
    assert [collect_sorted_rows(df, "payload") for df in output_dfs] == [
        [(e.payload,)] for e in log
    ]


def test_overwrites_only_requested_days_so_late_events_cause_no_data_loss(
    spark, tmp_path
):
    def write_and_collect(log, days=None):
        messages_df = make_message_df(spark, log)
        catalog = make_column_catalog(spark, ITEM_CATALOG)
        table = log_outputs.store_daily_changes(
            messages_df, catalog, [ITEM.table], output_path, days
        )
        return collect_sorted_rows(
            table.read(), "day(commit_day)", "row_key", "net_op", "changes"
        )

    output_path = str(tmp_path)
    late_event = create(2, {"id": 2})
    day1_event = create(1, {"id": 1})
    day2_event = update(3, {"id": 1}, commit_ms=DAY_MS)
    full_log = [day1_event, day2_event, late_event, replace(day2_event, pos=4)]
    write_and_collect([day1_event])
    assert write_and_collect([day2_event, late_event]) == [
        (1, "1", "insert", 1),
        (2, "1", "update", 1),
    ]
    assert write_and_collect(full_log, [date(1970, 1, 2)]) == [
        (1, "1", "insert", 1),
        (2, "1", "update", 2),
    ]
    assert write_and_collect(full_log, [date(1970, 1, 1)]) == [
        (1, "1", "insert", 1),
        (1, "2", "insert", 1),
        (2, "1", "update", 2),
    ]


def test_compaction_keeps_previous_version_readable(spark, landing, tmp_path):
    changes = [update(pos, {"id": 1, "stock": pos}) for pos in range(3)]
    landing.add(*changes)
    log = VersionedTable(spark, str(tmp_path / "log"))
    log.adopt(landing.folder, MESSAGE_SCHEMA)
    log_outputs.compact_log(log, make_column_catalog(spark, ITEM_CATALOG))

    assert collect_sorted_rows(log.read(), "payload") == [(changes[-1].payload,)]
    assert log.read(version=1).count() == 3
    assert log.unused_folders(keep_versions=1) == []
