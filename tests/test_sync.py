"""Tests for syncing selected tables across multiple batches, restarts and schema changes."""

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import batched
from queue import Queue
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from lakemirror.frames import side_by_side
from lakemirror.jobs.log_reports import LogReports
from lakemirror.jobs.sync import (
    SHARED_JOB,
    create_targets,
    initial_load,
    load_snapshot,
    create_standalone_sync,
    sync_tables,
)
from lakemirror.jobs.sync_reports import loss_report, lost_values
from lakemirror.jobs.validation import repair
from lakemirror.model import (
    LOG_START,
    UPDATE_TIME_COLUMN,
    BatchId,
    DeleteMode,
    Position,
    StartMode,
    TableName,
    TargetSchema,
)
from lakemirror.operators.catalog import target_schemas
from lakemirror.operators.snapshots import snapshot_schema
from lakemirror.sinks.target import TargetOptions
from lakemirror.streaming.database_sync import DatabaseMirror
from lakemirror.streaming.runner import StreamRunner
from tests.builders import (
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
from tests.explain import get_query_plan
from tests.one_by_one import ITEM, ITEM_CATALOG, expected_items, generate_random_log

_CATALOG = ITEM_CATALOG | {
    "shop.till": "*id int, cash double",
    "ops.trail": "line text",
}
_TILL = TableName("shop", "till")
_TRAIL = TableName("ops", "trail")


@pytest.fixture
def columns(spark):
    return make_column_catalog(spark, _CATALOG)


def _read_items(warehouse):
    return collect_sorted_rows(
        warehouse.target(ITEM.table).read().drop(UPDATE_TIME_COLUMN)
    )


def test_batches_apply_exactly_once_despite_crashes(
    columns, landing, warehouse, crashing_run
):
    events = generate_random_log(seed=1)
    for batch in batched(events, 160):
        landing.add(*batch)
    sync_tables(
        landing.stream(),
        columns,
        [ITEM.table],
        warehouse,
        crashing_run,
        mode=StartMode.INITIAL,
        options=TargetOptions(DeleteMode.FLAG),
    )

    target = warehouse.target(ITEM.table)
    assert _read_items(warehouse) == expected_items(events, DeleteMode.FLAG)
    assert target.merge_reports().count() == 3
    upserts = sum(event.op != "d" for event in events)
    assert collect_sorted_rows(target.read_traced(), "sum(_trace.upserts)") == [
        (upserts,)
    ]


def test_retry_completes_partially_committed_batch(spark, columns, warehouse):
    schemas = target_schemas(columns, [ITEM.table, _TILL])
    messages_df = make_message_df(
        spark, [create(1, {"id": 1}), create(2, {"id": 2}, table="shop.till")]
    )
    create_standalone_sync(warehouse, schemas[:1]).apply(
        messages_df, BatchId("stream", 0)
    )
    create_standalone_sync(warehouse, schemas).apply(messages_df, BatchId("stream", 0))

    for schema in schemas:
        assert collect_sorted_rows(
            warehouse.target(schema.table).read_traced(), "_trace.upserts"
        ) == [(1,)]


def test_running_sync_picks_up_new_files_until_stopped(spark, landing, warehouse, run):
    run, sync = replace(
        run, interval=timedelta(milliseconds=100)
    ), create_standalone_sync(warehouse, [ITEM])
    batch_results = Queue()

    def process_batch(messages_df, batch_id):
        batch_results.put(sync.apply(messages_df, batch_id))

    with side_by_side(spark, on_error=lambda: run.stop(spark)) as submit:
        submit(lambda: run.for_each_batch(landing.stream(), process_batch))
        for key in (1, 2):
            landing.add(create(key, {"id": key}))
            batch_results.get(timeout=120)
        run.stop(spark)
    assert _read_items(warehouse) == [(1, None, None), (2, None, None)]


def test_stream_fails_after_three_restarts(landing, tmp_path):
    landing.add(create(1, {"id": 1}))
    attempts = []

    def fail_batch(_, batch_id):
        attempts.append(batch_id)
        raise OSError("disk full")

    runner = StreamRunner(str(tmp_path / "checkpoint"), restart_delay=timedelta(0))
    with pytest.raises(StreamingQueryException, match="disk full"):
        runner.for_each_batch(landing.stream(), fail_batch)
    assert attempts == attempts[:1] * 4


def test_columns_are_added_mid_stream_and_across_restarts(
    columns, landing, warehouse, run
):
    landing.add(
        create(1, {"id": 1, "name": "a"}), create(30, {"id": 2, "TIER": 5, "ghost": 1})
    )
    landing.add(
        make_schema_event(40, "ALTER TABLE item ADD tier TEXT, ADD `due.time` DATETIME")
    )
    sync_tables(landing.stream(), columns, [ITEM.table], warehouse, run)
    assert _read_items(warehouse) == [
        (1, "a", None, None, None),
        (2, None, None, "5", None),
    ]

    landing.add(
        make_schema_event(20, "ALTER TABLE item ADD tier INT"),
        make_schema_event(35, "ALTER TABLE item DROP tier"),
        update(25, {"id": 2, "tier": 4}),
        update(50, {"id": 1, "due.time": 1704067200000}),
    )
    sync_tables(landing.stream(), columns, [ITEM.table], warehouse, run)
    assert _read_items(warehouse) == [
        (1, "a", None, None, "2024-01-01 00:00:00"),
        (2, None, None, 5, None),
    ]
    assert collect_sorted_rows(loss_report(warehouse, [ITEM.table])) == [
        ("shop", "item", "unknown_column", "ghost", 1)
    ]


def test_late_event_fills_columns_not_set_by_newer_events(spark, warehouse):
    sync = create_standalone_sync(warehouse, [ITEM])
    sync.apply(make_message_df(spark, [update(9, {"id": 1, "name": "new"})]))
    late_event = update(2, {"id": 1, "name": "old", "stock": 3, "tier": 4})
    sync.apply(
        make_message_df(
            spark, [make_schema_event(1, "ALTER TABLE item ADD tier INT"), late_event]
        )
    )
    assert _read_items(warehouse) == [(1, "new", 3, 4)]


def test_unprocessable_messages_are_quarantined_unchanged(
    columns, landing, warehouse, run
):
    # Synthetic, deliberately unprocessable payloads mapped to their expected rejection reasons.
    expected_reasons = {
        None: "empty",
        '{"op": "c", "after": {': "broken",
        '{"ts_ms": 1}': "not_event",
        Event(None, 1, history='{"ddl": "ALTER').payload: "unreadable_ddl",
        make_schema_event(2, "ALTER TABLE item DROP name").payload: "ddl_not_applied",
        Event("t", 3, {"id": 1}).payload: "unsupported_op",
        update(4, None).payload: "no_image",
        update(5, {"id": None}).payload: "no_row_key",
        create(6, {"line": "x"}, table="ops.trail").payload: "no_table_key",
        create(7, {"id": 1}, table="shop.till").payload: "unrouted",
    }
    ignored_events = [delete(9, {"id": 1}), read({"id": 2})]
    landing.add(
        *expected_reasons, *ignored_events, create(8, {"id": 1, "stock": "many"})
    )
    sync_tables(landing.stream(), columns, [ITEM.table, _TRAIL], warehouse, run)

    assert _read_items(warehouse) == [(1, None, None)]
    assert (
        dict(
            collect_sorted_rows(
                warehouse.set_aside(SHARED_JOB).read(), "payload", "reason"
            )
        )
        == expected_reasons
    )
    report = warehouse.target(ITEM.table).merge_reports().first()
    assert (report.events, report.failed_conversions) == ({"c": 1}, 1)
    lost_values_df = lost_values(warehouse.target(ITEM.table))
    assert collect_sorted_rows(lost_values_df, "column_name", "loss") == [
        ("stock", "failed_conversion")
    ]


def test_restart_does_not_change_start_position(columns, landing, warehouse, run):
    for start, pos in ((Position(1, 10, 0), 10), (LOG_START, 5)):
        landing.add(create(pos, {"id": pos}), create(pos - 1, {"id": pos - 1}))
        options = TargetOptions(start=start)
        sync_tables(
            landing.stream(), columns, [ITEM.table], warehouse, run, options=options
        )
    assert _read_items(warehouse) == [(10, None, None)]


def test_initial_load_resets_state_and_counts_distinct_rows(
    columns, landing, warehouse, run
):
    def run_initial_load():
        return initial_load(
            landing.stream(), columns, ITEM.table, warehouse, run, source_rows=2
        )

    landing.add(
        update(5, {"id": 1, "name": "new"}), *[read({"id": 1, "name": "old"})] * 2
    )
    first_load = run_initial_load()
    landing.add(read({"id": 2}), read({"id": 3}, table="shop.till"))
    second_load = run_initial_load()

    assert (first_load.snapshot_rows, first_load.complete) == (1, False)
    assert (second_load.snapshot_rows, second_load.complete) == (2, True)
    assert _read_items(warehouse) == [(1, "new", None), (2, None, None)]
    assert warehouse.target(ITEM.table).merge_reports().count() == 2


def test_targets_are_created_and_dropped(spark, columns, warehouse):
    missing_table = TableName("no", "such")
    statuses = create_targets(columns, [ITEM.table, _TRAIL, missing_table], warehouse)
    assert statuses == {
        ITEM.table: "created",
        _TRAIL: "no_key",
        missing_table: "not_found",
    }

    load_snapshot(warehouse.target(ITEM.table), spark.range(3))
    create_targets(columns, [ITEM.table], warehouse)
    assert len(_read_items(warehouse)) == 3
    create_targets(columns, [ITEM.table], warehouse, drop=True)
    assert _read_items(warehouse) == []


def test_cdc_resumes_from_snapshot_position(spark, warehouse):
    snapshot_time = datetime(2024, 1, 1)
    sync_time = datetime(2024, 1, 2)
    sync = create_standalone_sync(
        warehouse, [ITEM], options=TargetOptions(DeleteMode.APPLY), stamp=sync_time
    )
    target = warehouse.target(ITEM.table)
    snapshot_df = spark.range(200).selectExpr(
        "id as ID", "'a' as name", "id * 2147483647 as stock"
    )
    load_snapshot(target, snapshot_df, Position(1, 10, 0), snapshot_time)
    events = [update(9, {"id": 0, "name": "x"}), update(10, {"id": 1, "name": None})]
    sync.apply(make_message_df(spark, [*events, delete(11, {"id": 2})]))
    load_snapshot(target, snapshot_df)

    assert collect_sorted_rows(target.read().where("id < 4")) == [
        (0, "a", 0, str(snapshot_time)),
        (1, None, 2147483647, str(sync_time)),
        (3, "a", None, str(snapshot_time)),
    ]
    assert target.read(version=2).count() == 200
    assert len(target.table.commit().segments[0].partitions) == 16
    assert collect_sorted_rows(target.look_up(1), "id", "name") == [(1, None)]
    assert len(target.look_up(1).inputFiles()) == 2

    warehouse.register_views([ITEM.table])
    assert collect_sorted_rows(spark.sql("select count(*) from shop_item")) == [(199,)]


def test_snapshot_and_cdc_keys_match_across_data_types(spark, warehouse):
    key_exprs = (
        "timestamp_ntz'2024-01-01 00:00:00' as shift_time",
        "date'1970-01-11' as day",
        "1.50 as rate",
        "x'01ff' as token",
    )
    snapshot_df = spark.range(1).selectExpr(*key_exprs, "'old' as note")
    schema = snapshot_schema(
        snapshot_df, ITEM.table, ["shift_time", "day", "rate", "token"]
    )
    sync = create_standalone_sync(warehouse, [schema])
    load_snapshot(warehouse.target(ITEM.table), snapshot_df)
    key = {"shift_time": 1704067200000, "day": 10, "rate": "1.50", "token": "Af8="}
    sync.apply(make_message_df(spark, [update(1, key | {"note": "new"})]))

    assert _read_items(warehouse) == [("2024-01-01 00:00:00", "10", 1.5, "Af8=", "new")]


def test_tables_with_same_target_name_are_stored_separately(
    spark, landing, warehouse, run
):
    tables = [TableName("a_b", "c"), TableName("a", "b_c")]
    columns = make_column_catalog(spark, {str(table): "*id int" for table in tables})
    landing.add(
        create(1, {"id": 1}, table="a_b.c"), create(2, {"id": 2}, table="A.B_C")
    )
    sync_tables(landing.stream(), columns, tables, warehouse, run)

    assert [
        collect_sorted_rows(warehouse.target(table).read(), "id") for table in tables
    ] == [[(1,)], [(2,)]]
    with pytest.raises(ValueError, match="a_b_c"):
        warehouse.register_views(tables)


def test_many_layouts_are_merged_in_groups(spark, warehouse, monkeypatch):
    monkeypatch.setattr("lakemirror.streaming.table_sync._LAYOUTS_PER_GROUP", 2)
    schemas = [
        TargetSchema.declare(
            TableName("shop", dtype), ["id"], {"id": "int", "value": dtype}
        )
        for dtype in ("int", "double", "string")
    ]
    events = [
        create(1, {"id": key}, table=str(schema.table))
        for key, schema in enumerate(schemas)
    ]
    create_standalone_sync(warehouse, schemas).apply(make_message_df(spark, events))

    rows_per_table = [
        collect_sorted_rows(warehouse.target(schema.table).read(), "id")
        for schema in schemas
    ]
    assert rows_per_table == [[(0,)], [(1,)], [(2,)]]


def test_tables_with_same_layout_share_spark_jobs(spark, warehouse):
    def count_sync_jobs(num_shards):
        shards = [
            replace(ITEM, table=TableName(f"of_{num_shards}", f"t{i}"))
            for i in range(num_shards)
        ]
        sync = create_standalone_sync(warehouse, shards)
        spark.sparkContext.setJobGroup(f"{num_shards} shards", "")
        for pos in range(4):
            images = (
                {"id": pos % 2, "name": f"{shard.table}@{pos}", "x": 1}
                for shard in shards
            )
            events = [
                update(pos, image, table=image["name"].split("@")[0])
                for image in images
            ]
            sync.apply(make_message_df(spark, events))
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(
            f"{num_shards} shards"
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for table in (shards[0].table, shards[-1].table):
            target = warehouse.target(table)
            assert collect_sorted_rows(target.read(), "id", "name") == [
                (0, f"{table}@2"),
                (1, f"{table}@3"),
            ]
            assert lost_values(target).count() == 4
        return len(job_ids)

    assert count_sync_jobs(40) <= count_sync_jobs(3) + 4


def test_thousands_of_unknown_columns_do_not_change_layout(spark, warehouse):
    sync = create_standalone_sync(warehouse, [ITEM])
    target = warehouse.target(ITEM.table)
    sync.apply(make_message_df(spark, [create(1, {"id": 1})]))
    original_layout = target.layout
    unknown_columns = {f"ghost_{i}": i for i in range(17_000)}
    sync.apply(
        make_message_df(spark, [update(2, {"id": 1, "stock": 5} | unknown_columns)])
    )

    assert _read_items(warehouse) == [(1, None, 5)]
    assert collect_sorted_rows(lost_values(target).groupBy("loss").count()) == [
        ("unknown_column", 17_000)
    ]
    assert target.layout == original_layout
    assert "ghost" not in target.table.commit().to_json() + get_query_plan(
        target.read()
    )

    sync.apply(
        make_message_df(
            spark, [make_schema_event(3, "ALTER TABLE item ADD ghost_7 INT")]
        )
    )
    assert _read_items(warehouse) == [(1, None, 5, 7)]


@pytest.mark.parametrize("batch_size", [1, 3, 6])
def test_lost_values_do_not_depend_on_batching(spark, warehouse, batch_size):
    early_event = create(5, {"id": 1, "n": "abc", "stock": "many"})
    events = [
        *(
            early_event,
            make_schema_event(4, "ALTER TABLE item ADD n TEXT"),
            create(6, {"id": 2, "n": "def"}),
        ),
        *(
            make_schema_event(3, "ALTER TABLE item ADD n INT"),
            early_event,
            create(7, {"id": 3, "n": 1}),
        ),
    ]
    for batch in batched(events, batch_size):
        create_standalone_sync(warehouse, [ITEM]).apply(make_message_df(spark, batch))
    assert collect_sorted_rows(
        loss_report(warehouse, [ITEM.table]), "column_name", "loss", "lost"
    ) == [
        ("n", "failed_conversion", 2),
        ("stock", "failed_conversion", 1),
    ]


def test_adding_column_does_not_backfill_deleted_values(spark, warehouse):
    sync = create_standalone_sync(
        warehouse, [ITEM], options=TargetOptions(DeleteMode.APPLY)
    )
    reinsert_events = [
        create(1, {"id": 1, "n": 1}),
        delete(2, {"id": 1}),
        create(3, {"id": 1}),
    ]
    set_null_events = [create(4, {"id": 2, "n": 2}), update(5, {"id": 2, "n": None})]
    sync.apply(
        make_message_df(
            spark, [*reinsert_events, *set_null_events, create(6, {"id": 3, "n": 3})]
        )
    )
    sync.apply(
        make_message_df(spark, [make_schema_event(7, "ALTER TABLE item ADD n INT")])
    )

    items_df = warehouse.target(ITEM.table).read_traced()
    assert collect_sorted_rows(items_df, "id", "n", "_trace.upserts") == [
        (1, None, 2),
        (2, None, 2),
        (3, 3, 1),
    ]


@pytest.mark.parametrize(("rows", "partitions"), [(1, 1), (500, 16)])
def test_batches_are_hash_partitioned_regardless_of_size(
    spark, warehouse, rows, partitions
):
    events = [create(key, {"id": key}) for key in range(rows)]
    create_standalone_sync(warehouse, [ITEM]).apply(make_message_df(spark, events))
    partition_dirs = {
        path.split("/")[-2] for path in warehouse.target(ITEM.table).read().inputFiles()
    }
    assert len(partition_dirs) == partitions
    assert all(dirname.startswith("__part=") for dirname in partition_dirs)


def test_table_and_database_syncs_preserve_raw_row_keys(
    spark, landing, warehouse, run, tmp_path
):
    catalog = {
        "a.price": "*k decimal(9,2)",
        "a.code": "*k int",
        "a.pair": "*k text, *l text",
    }
    images = {
        "a.price": [{"k": "10.50"}],
        "a.code": [{"k": "007"}, {"k": 7}],
        "a.pair": [
            {"k": "p|q", "l": "r"},
            {"k": "p", "l": "q|r"},
            {"k": "\\", "l": ""},
        ],
    }
    events = [
        create(pos, row, table=table)
        for table in images
        for pos, row in enumerate(images[table])
    ]
    landing.add(*events)
    columns = make_column_catalog(spark, catalog)
    mirror = DatabaseMirror(spark, str(tmp_path / "all"))
    tables = [TableName.parse(table) for table in catalog]
    targets = sync_tables(landing.stream(), columns, tables, warehouse, run)
    mirror.start(columns)
    mirror.apply(make_message_df(spark, events))

    cell_dfs = (
        t.cells().where(f"column_name != '{UPDATE_TIME_COLUMN}'")
        for t in targets.values()
    )
    cells = [cell for df in cell_dfs for cell in collect_sorted_rows(df)]
    assert [cell[2] for cell in cells if cell[3] == "k"] == [
        "10.50",
        "007",
        "7",
        "\\|",
        "p|q|r",
    ]
    assert set(cells) == set(collect_sorted_rows(mirror.cells()))


def test_new_table_is_loaded_without_affecting_existing_tables(
    columns, landing, warehouse, run
):
    till_kwargs = {"table": "shop.till"}
    landing.add(
        create(1, {"id": 1}), read({"id": 9}), read({"id": 1, "cash": 1}, **till_kwargs)
    )
    sync_tables(landing.stream(), columns, [ITEM.table], warehouse, run)
    till_runner = replace(run, checkpoint=f"{run.checkpoint}-till")
    initial_load(landing.stream(), columns, _TILL, warehouse, till_runner)

    landing.add(
        update(2, {"id": 1, "cash": 5}, **till_kwargs),
        read({"id": 2}, **till_kwargs),
        read({"id": 8}),
    )
    landing.add(create(3, {"id": 2}))
    sync_tables(
        landing.stream(),
        columns,
        [ITEM.table, _TILL],
        warehouse,
        run,
        newcomers=[_TILL],
    )

    assert collect_sorted_rows(warehouse.target(_TILL).read(), "id", "cash") == [
        (1, 5.0),
        (2, None),
    ]
    items_df = warehouse.target(ITEM.table).read_traced()
    assert collect_sorted_rows(items_df, "id", "_trace.upserts") == [(1, 1), (2, 1)]


def test_initial_load_persists_progress_per_batch(
    columns, landing, warehouse, crashing_run
):
    def run_initial_load():
        args = (landing.stream(), columns, ITEM.table, warehouse, crashing_run)
        initial_load(*args, source_rows=2, resume=True)

    landing.add(read({"id": 1}), read({"id": 1}), create(1, {"id": 2}))
    run_initial_load()
    landing.add(
        read({"id": 1}), delete(2, {"id": 1}), create(1, {"id": 7}, table="shop.till")
    )
    landing.add(
        read({"id": 2}), make_schema_event(3, "TRUNCATE item"), create(4, {"id": 3})
    )
    run_initial_load()

    assert [
        row[1:]
        for row in collect_sorted_rows(warehouse.target(ITEM.table).load_reports())
    ] == [
        (2, 0, 0, 0, 0.0, False),
        (2, 3, 1, 2, 0.5, False),
        (2, 5, 1, 2, 0.5, False),
        (2, 8, 2, 3, 1.0, True),
    ]


def test_initial_load_with_hard_deletes_counts_remaining_rows(
    columns, landing, warehouse, run
):
    landing.add(read({"id": 1}), read({"id": 2}), delete(1, {"id": 3}))
    landing.add(delete(2, {"id": 1}), read({"id": 3}))
    options = TargetOptions(DeleteMode.APPLY)
    initial_load(landing.stream(), columns, ITEM.table, warehouse, run, options=options)
    assert warehouse.target(ITEM.table).load_progress == (
        None,
        5,
        3,
        len(_read_items(warehouse)),
    )


@pytest.mark.parametrize("mode", StartMode)
def test_stale_row_report_matches_target_row_counts(spark, columns, warehouse, mode):
    messages_df = make_message_df(
        spark, [*generate_random_log(seed=3), read({"id": 99})]
    )
    tables = [ITEM.table, _TILL]
    create_standalone_sync(warehouse, target_schemas(columns, tables), mode).apply(
        messages_df
    )
    log_stub = SimpleNamespace(
        messages=lambda: messages_df, columns=lambda: columns, listed=lambda: tables
    )

    row_counts = [
        (table.tbl, warehouse.target(table).read().count()) for table in tables
    ]
    assert (
        collect_sorted_rows(LogReports(log_stub).stale_rows(mode), "tbl", "target_rows")
        == row_counts
    )


def test_timestamps_are_formatted_in_time_zone_of_first_run(
    spark, landing, warehouse, run
):
    columns = make_column_catalog(
        spark, {"shop.item": "*id int, sold_time datetime, a_time bigint"}
    )
    sync_time = datetime(2024, 1, 15, 12)
    for key, zone, millis in (
        (1, "America/New_York", 1704067200000),
        (2, "UTC", 1688169600999),
    ):
        landing.add(create(key, {"id": key, "sold_time": millis, "a_time": millis}))
        sync_kwargs = {"options": TargetOptions(zone=zone), "stamp": sync_time}
        sync_tables(
            landing.stream(), columns, [ITEM.table], warehouse, run, **sync_kwargs
        )

    target = warehouse.target(ITEM.table)
    assert collect_sorted_rows(target.read()) == [
        (1, "2023-12-31 19:00:00", 1704067200000, "2024-01-15 07:00:00"),
        (2, "2023-06-30 20:00:00", 1688169600999, "2024-01-15 07:00:00"),
    ]
    sold_time_expr = (
        "make_timestamp_ntz(2025 - id, 6 * id - 5, 1, 0, 0, 0) as sold_time"
    )
    assert not any(
        repair(target, spark.range(1, 3).selectExpr("id", sold_time_expr)).values()
    )


def test_repair_preserves_cdc_format_of_decimal_keys(spark, warehouse):
    schema = TargetSchema.declare(
        ITEM.table, ["rate"], {"rate": "double", "note": "string"}
    )
    sync = create_standalone_sync(warehouse, [schema])
    sync.apply(
        make_message_df(
            spark, [create(1, {"rate": "1.50"}), create(2, {"rate": "9.00"})]
        )
    )
    source_df = spark.range(2).selectExpr(
        "cast(id + 1.5 as decimal(9, 2)) as rate", "'new' as note"
    )
    repair(warehouse.target(ITEM.table), source_df)
    sync.apply(make_message_df(spark, [update(3, {"rate": "2.50", "note": "newer"})]))
    assert _read_items(warehouse) == [(1.5, "new"), (2.5, "newer")]


def test_sync_and_repair_handle_special_column_names(spark, warehouse):
    names = [
        "order.id",
        "select",
        "a`b",
        "unit price",
        "größe",
        "written",
        "at",
        "finding",
    ]
    schema = TargetSchema.declare(ITEM.table, names[:2], dict.fromkeys(names, "string"))
    sync = create_standalone_sync(warehouse, [schema])
    image = {name.title(): name for name in names}
    for pos in (1, 2):
        sync.apply(make_message_df(spark, [update(pos, image)]))
    target = warehouse.target(ITEM.table)
    assert target.read().columns == [*names, UPDATE_TIME_COLUMN]
    assert _read_items(warehouse) == [tuple(names)]

    source_df = target.read().withColumn("a`b", lit("repaired"))
    assert repair(target, source_df) == {"inserted": 0, "updated": 1, "deleted": 0}


def test_soft_delete_flag_cannot_shadow_source_column(warehouse):
    schema = TargetSchema.declare(
        ITEM.table, ["id"], {"id": "int", "is_deleted": "int"}
    )
    with pytest.raises(ValueError, match="is_deleted"):
        warehouse.target(ITEM.table).create(schema, TargetOptions(DeleteMode.FLAG))
