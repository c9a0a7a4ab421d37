"""Tests for widening column types to recover values lost to failed casts."""

from decimal import Decimal

from lakemirror.jobs import widening
from lakemirror.jobs.sync import load_snapshot, create_standalone_sync
from lakemirror.jobs.widening import widen_columns, widen_targets, widened_cells
from lakemirror.model import UPDATE_TIME_COLUMN, DeleteMode, TableName, TargetSchema
from lakemirror.operators.keys import target_events
from lakemirror.sinks.target import TargetOptions
from tests.builders import (
    create,
    delete,
    make_message_df,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.one_by_one import ITEM


def test_widening_selects_and_persists_first_compatible_type(spark, warehouse):
    schema = TargetSchema.declare(
        ITEM.table, ["id"], dict.fromkeys(["id", *"abcde"], "int")
    )
    events = [
        make_schema_event(2, "ALTER TABLE item ADD f INT"),
        create(
            3,
            {
                "id": 1,
                "a": 2**31,
                "b": 2**64,
                "c": "1.5",
                "d": "x",
                "e": "x",
                "f": 2**40,
            },
        ),
        create(4, {"id": 2, "a": 1, "b": 2, "c": 3, "d": "012", "e": 5}),
        update(5, {"id": 1, "e": 6}),
    ]
    sync = create_standalone_sync(warehouse, [schema])
    target = warehouse.target(ITEM.table)
    sync.apply(make_message_df(spark, events))
    type_changes = widen_columns(target, make_message_df(spark, events))

    expected_types = {
        "a": "bigint",
        "b": "decimal(20,0)",
        "c": "double",
        "d": "string",
        "f": "bigint",
    }
    assert type_changes == [
        (name, "int", new_type) for name, new_type in expected_types.items()
    ]
    cells_df = widened_cells(target, type_changes).where("column_name = 'd'")
    assert collect_sorted_rows(cells_df, "text_value", "restored") == [
        ("012", False),
        ("x", True),
    ]
    assert widen_columns(target, make_message_df(spark, events)) == []
    assert target.table.commit().version == 3

    late_event = make_schema_event(1, "ALTER TABLE item ADD f INT")
    sync.apply(
        make_message_df(
            spark, [late_event, update(6, {"id": 2, "b": 2**63, "f": 2**33})]
        )
    )
    assert collect_sorted_rows(target.read().drop(UPDATE_TIME_COLUMN)) == [
        (1, 2**31, Decimal(2**64), 1.5, "x", 6, 2**40),
        (2, 1, Decimal(2**63), 3.0, "012", 5, 2**33),
    ]


def test_widening_preserves_snapshot_values_and_ignores_deleted_values(
    spark, warehouse
):
    sync = create_standalone_sync(
        warehouse, [ITEM], options=TargetOptions(DeleteMode.APPLY)
    )
    target = warehouse.target(ITEM.table)
    load_snapshot(target, spark.range(1).selectExpr("id", "7 as stock"))
    reinsert_events = [
        create(1, {"id": 1, "stock": "x"}),
        delete(2, {"id": 1}),
        create(3, {"id": 1}),
    ]
    messages_df = make_message_df(
        spark, [*reinsert_events, create(4, {"id": 2, "stock": 2**31})]
    )
    sync.apply(messages_df)

    assert widen_columns(target, messages_df) == [("stock", "int", "bigint")]
    assert collect_sorted_rows(target.read(), "id", "stock") == [
        (0, 7),
        (1, None),
        (2, 2**31),
    ]


def test_widen_targets_parses_only_messages_with_latest_values(
    spark, warehouse, monkeypatch
):
    parsed_ids_by_table = {}

    def spy_target_events(df, schema, ops):
        parsed_ids_by_table[schema.table.tbl] = collect_sorted_rows(df, "msg_id")
        return target_events(df, schema, ops)

    monkeypatch.setattr(widening, "target_events", spy_target_events)
    tables = [TableName("shop", name) for name in ("item", "bin", "rack")]
    schemas = [
        TargetSchema.declare(table, ["id"], {"id": "int", "n": "int"})
        for table in tables
    ]
    events = [update(pos, {"id": 1, "n": 2**31 + pos}) for pos in range(1, 51)]
    events += [
        create(51, {"id": key, "n": n}, table="shop.bin")
        for key, n in ((1, "x"), (2, "07"))
    ]
    messages_df = make_message_df(
        spark, [*events, create(52, {"id": 1, "n": 1}, table="shop.rack")]
    )
    create_standalone_sync(warehouse, schemas).apply(messages_df)
    items, bins, racks = map(warehouse.target, tables)

    type_changes = widen_targets([items, bins, racks], messages_df)
    assert type_changes == {
        items: [("n", "int", "bigint")],
        bins: [("n", "int", "string")],
    }
    assert parsed_ids_by_table == {"item": [(50,)], "bin": [(51,), (52,)]}
    assert collect_sorted_rows(items.read(), "n") == [(2**31 + 50,)]
    assert collect_sorted_rows(bins.read(), "n") == [("07",), ("x",)]
