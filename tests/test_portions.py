"""Tests that the number of log messages per task stays bounded regardless of input file size."""

import re

import pytest

from lakemirror.frames import cached
from lakemirror.jobs.sync import initial_load, sync_tables
from lakemirror.jobs.sync_reports import loss_report
from lakemirror.model import TableName
from lakemirror.operators.cells import replay_events
from lakemirror.operators.compaction import select_retained_messages
from lakemirror.operators.events import ALL_OPS
from lakemirror.operators.keys import keyed_events
from lakemirror.operators.portions import (
    PARTITION_BYTES_SETTING,
    repartition_by_size,
    target_partition_count,
)
from lakemirror.sinks.target import TargetOptions
from lakemirror.streaming import database_sync, table_sync, true_mirror
from tests.builders import (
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

_ITEM = TableName("shop", "item")
_IDS = range(1, 1001)
# A partition holds about 30 of these messages. The limit allows for hash partitioning skew.
_PORTION_BYTES, _MOST_PER_TASK = 8_000, 60


@pytest.fixture(autouse=True)
def small_portions(spark):
    spark.conf.set(PARTITION_BYTES_SETTING, _PORTION_BYTES)
    yield
    spark.conf.unset(PARTITION_BYTES_SETTING)


@pytest.fixture
def columns(spark):
    return make_column_catalog(
        spark, {"shop.item": "*id int, stock int, sale_time datetime"}
    )


def _make_create_events(**overrides):
    return [
        create(row_id, {"id": row_id, "stock": row_id} | overrides) for row_id in _IDS
    ]


def _max_rows_per_task(df):
    counts = df.selectExpr("spark_partition_id() as task").groupBy("task").count()
    return max((count for _, count in counts.collect()), default=0)


def _spy_on_cache(monkeypatch, module):
    """Return a list that records the max rows per partition of each batch ``module`` caches."""
    max_row_counts = []

    def cached_spy(df):
        max_row_counts.append(_max_rows_per_task(df))
        return cached(df)

    monkeypatch.setattr(module, "cached", cached_spy)
    return max_row_counts


def test_compaction_bounds_partition_size_without_shuffling_cells(spark, columns):
    changes = [
        update(2001, {"id": 1, "stock": 0}),
        update(2002, {"id": 2}),
        delete(2003, {"id": 3}),
    ]
    retained_df = select_retained_messages(
        make_message_df(spark, [*_make_create_events(), *changes]), columns
    )

    assert not re.search(
        "Exchange hashpartitioning.*column_name", get_query_plan(retained_df)
    )
    num_partitions = re.search(
        r"row_key#\d+, (\d+)\), REPARTITION_BY_NUM", get_query_plan(retained_df)
    )[1]
    assert int(num_partitions) * _MOST_PER_TASK >= len(_IDS)
    expected_value_rows = [(msg_id, "values") for msg_id in (2, *range(4, 1003))]
    assert collect_sorted_rows(retained_df) == [*expected_value_rows, (1003, "delete")]


def test_skips_repartition_when_partitions_fit_target_size(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    for payload in ("'{}'", "string(null)"):
        messages = spark.range(0, 100, 1, num_partitions).selectExpr(
            "id as msg_id", f"{payload} as payload"
        )
        assert repartition_by_size(messages) is messages


def test_true_mirror_bounds_partition_size_on_apply_and_rebuild(
    spark, columns, tmp_path, monkeypatch
):
    max_row_counts = []
    original_cells_of = true_mirror._cells_of

    def cells_of_spy(events, histories):
        max_row_counts.append(_max_rows_per_task(events))
        return original_cells_of(events, histories)

    monkeypatch.setattr(true_mirror, "_cells_of", cells_of_spy)
    mirror = true_mirror.TrueMirror(spark, str(tmp_path / "mirror"))
    mirror.create(columns)
    mirror.apply(
        make_message_df(spark, _make_create_events(note="x" * 120)[1:]).coalesce(1)
    )
    mirror.apply(
        make_message_df(
            spark, [make_schema_event(1, "ALTER TABLE item DROP COLUMN stock")]
        )
    )

    assert len(max_row_counts) == 3 and 0 < max(max_row_counts) <= _MOST_PER_TASK
    stock_df = mirror.cells().where("column_name = 'stock'")
    assert collect_sorted_rows(stock_df, "int(row_key)", "int(value_text)") == [
        (n, n) for n in _IDS[1:]
    ]


def test_replay_bounds_partition_size_without_shuffling_cells(spark, columns):
    recreated = [delete(2001, {"id": 1}), create(2002, {"id": 1})]
    messages = make_message_df(
        spark, [*_make_create_events(), *recreated, delete(2003, {"id": 2, "stock": 2})]
    )
    cells = replay_events(
        keyed_events(messages, columns, ALL_OPS), target_partition_count(messages)
    )

    assert not re.search(
        "Exchange hashpartitioning.*column_name", get_query_plan(cells)
    )
    assert _max_rows_per_task(cells.where("column_name = 'id'")) <= _MOST_PER_TASK
    unchanged = [(n, name, str(n)) for n in _IDS[2:] for name in ("id", "stock")]
    assert collect_sorted_rows(cells, "int(row_key)", "column_name", "text") == [
        (1, "id", "1"),
        *unchanged,
    ]


def test_new_database_backfill_bounds_partition_size(
    spark, columns, tmp_path, monkeypatch
):
    max_row_counts = _spy_on_cache(monkeypatch, database_sync)
    mirror = database_sync.DatabaseMirror(spark, str(tmp_path / "mirror"))
    mirror.start(columns, ["crm"])
    mirror.apply(make_message_df(spark, _make_create_events()).coalesce(1))
    mirror.start(columns)

    assert len(max_row_counts) == 2 and max(max_row_counts) <= _MOST_PER_TASK
    assert collect_sorted_rows(mirror.overview()) == [(*_ITEM, 2, 1000, 2000, 1000, 0)]


def test_database_sync_bounds_partition_size(spark, columns, landing, run, monkeypatch):
    max_row_counts = _spy_on_cache(monkeypatch, database_sync)
    mirror = database_sync.DatabaseMirror(spark, f"{landing.folder}-mirror")
    mirror.start(columns)
    landing.add(*_make_create_events())
    run.for_each_batch(landing.stream(), mirror.apply)

    assert max(max_row_counts) <= _MOST_PER_TASK
    assert collect_sorted_rows(mirror.read(_ITEM), "id", "stock") == [
        (n, n) for n in _IDS
    ]


def test_table_sync_bounds_partition_size(
    columns, landing, warehouse, run, monkeypatch
):
    max_row_counts = _spy_on_cache(monkeypatch, table_sync)
    hot_key_updates = [update(2000 + i, {"id": 1, "stock": -i}) for i in range(300)]
    landing.add(*_make_create_events(), *hot_key_updates)
    target = sync_tables(landing.stream(), columns, [_ITEM], warehouse, run)[_ITEM]

    assert max(max_row_counts) <= _MOST_PER_TASK
    assert collect_sorted_rows(target.read(), "id", "stock") == [
        (1, -299),
        *((n, n) for n in _IDS[1:]),
    ]


def test_sync_with_time_zone_bounds_partition_size(
    columns, landing, warehouse, run, monkeypatch
):
    max_row_counts = _spy_on_cache(monkeypatch, table_sync)
    options = TargetOptions(zone="Asia/Tokyo")
    landing.add(*_make_create_events(sale_time=1_704_067_200_000))
    targets = sync_tables(
        landing.stream(), columns, [_ITEM], warehouse, run, options=options
    )

    assert max(max_row_counts) <= _MOST_PER_TASK
    assert collect_sorted_rows(targets[_ITEM].read(), "sale_time") == [
        ("2024-01-01 09:00:00",)
    ] * len(_IDS)


def test_loss_report_aggregates_across_partitions(
    columns, landing, warehouse, run, monkeypatch
):
    max_row_counts = _spy_on_cache(monkeypatch, table_sync)
    landing.add(*_make_create_events(stock="many", colour="red"))
    targets = sync_tables(landing.stream(), columns, [_ITEM], warehouse, run)

    assert max(max_row_counts) <= _MOST_PER_TASK
    assert collect_sorted_rows(loss_report(warehouse, targets)) == [
        (*_ITEM, "failed_conversion", "stock", len(_IDS)),
        (*_ITEM, "unknown_column", "colour", len(_IDS)),
    ]


def test_initial_load_bounds_partition_size(
    columns, landing, warehouse, run, monkeypatch
):
    max_row_counts = _spy_on_cache(monkeypatch, table_sync)
    landing.add(*(read({"id": row_id, "stock": row_id}) for row_id in _IDS))
    report = initial_load(
        landing.stream(), columns, _ITEM, warehouse, run, source_rows=len(_IDS)
    )

    assert max(max_row_counts) <= _MOST_PER_TASK
    assert report.complete
    assert collect_sorted_rows(warehouse.target(_ITEM).read(), "id", "stock") == [
        (n, n) for n in _IDS
    ]


def test_published_view_includes_all_partitions(
    spark, columns, landing, warehouse, run, monkeypatch
):
    max_row_counts = _spy_on_cache(monkeypatch, table_sync)
    landing.add(*_make_create_events())
    sync_tables(
        landing.stream(), columns, [_ITEM], warehouse, run, publish_in="portioned"
    )

    assert max(max_row_counts) <= _MOST_PER_TASK
    assert collect_sorted_rows(spark.table("portioned.shop_item"), "id", "stock") == [
        (n, n) for n in _IDS
    ]
