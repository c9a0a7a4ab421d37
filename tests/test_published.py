"""Tests for publishing target tables as named SQL views."""

from lakemirror.jobs.sync import sync_tables
from lakemirror.jobs.sync_reports import profile_published
from lakemirror.model import UPDATE_TIME_COLUMN, DeleteMode, StartMode, TableName
from lakemirror.sinks.published import find_unpublishable_tables
from lakemirror.sinks.target import TargetOptions
from tests.builders import (
    make_column_catalog,
    create,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.one_by_one import ITEM, ITEM_CATALOG, expected_items, generate_random_log


def test_view_tracks_latest_commit_with_snapshot_isolation(
    spark, landing, warehouse, run
):
    def sync():
        catalog = {"shop.item": "*id int, it's\\ text", "shop.idle": "*id int"}
        columns = make_column_catalog(spark, catalog)
        tables = [*map(TableName.parse, catalog)]
        return sync_tables(
            landing.stream(), columns, tables, warehouse, run, publish_in="lake"
        )

    reader_session = spark.newSession()
    landing.add(
        create(1, {"id": 1, "it's\\": "a"}), create(2, {"id": 2, "it's\\": "a"})
    )
    sync()
    snapshot_df = reader_session.sql("select id from lake.shop_item")
    landing.add(
        make_schema_event(3, "ALTER TABLE item ADD n INT"), update(4, {"id": 1, "n": 5})
    )
    landing.add(create(5, {"id": 3}))
    profile_df = profile_published(reader_session, "lake", sync()).where(
        f"column_name != '{UPDATE_TIME_COLUMN}'"
    )

    assert collect_sorted_rows(snapshot_df) == [(1,), (2,)]
    current_df = reader_session.table("lake.shop_item").drop(UPDATE_TIME_COLUMN)
    assert collect_sorted_rows(current_df) == [
        (1, "a", 5),
        (2, "a", None),
        (3, None, None),
    ]
    assert collect_sorted_rows(profile_df.drop("db", "target_name")) == [
        ("idle", 1, "id", "int", "about id", 0, 0, 0),
        ("item", 1, "id", "int", "about id", 3, 3, 3),
        ("item", 2, "it's\\", "string", "about it's\\", 3, 2, 1),
        ("item", 4, "n", "int", "", 3, 1, 1),
    ]


def test_view_respects_target_delete_mode(spark, landing, warehouse, run):
    log = generate_random_log(seed=4)
    landing.add(*log[::2])
    landing.add(*log[1::2])
    settings = {"mode": StartMode.INITIAL, "options": TargetOptions(DeleteMode.FLAG)}
    stream = landing.stream()
    columns = make_column_catalog(spark, ITEM_CATALOG)
    sync_tables(
        stream, columns, [ITEM.table], warehouse, run, publish_in="flagged", **settings
    )

    view_df = spark.table("flagged.shop_item").drop(UPDATE_TIME_COLUMN)
    assert collect_sorted_rows(view_df) == expected_items(log, DeleteMode.FLAG)


def test_skips_only_colliding_or_invalid_view_names(spark, landing, warehouse, run):
    tables = [TableName.parse(name) for name in ("a_b.c", "a.b_c", "a.größe", "a.fine")]
    columns = make_column_catalog(spark, {str(table): "*id int" for table in tables})
    landing.add(create(1, {"id": 1}, table="a.fine"))
    sync_tables(landing.stream(), columns, tables, warehouse, run, publish_in="some")

    permanent_views = spark.sql("show views in some").where("not isTemporary")
    assert collect_sorted_rows(permanent_views, "viewName") == [("a_fine",)]
    assert list(find_unpublishable_tables(tables).values()) == [
        *["name_collides"] * 2,
        "name_not_allowed",
    ]
