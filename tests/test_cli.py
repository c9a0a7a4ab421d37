"""End-to-end CLI tests covering the mirror lifecycle."""

import json

import pytest

from lakemirror.cli import main
from lakemirror.frames import create_local_df
from lakemirror.mirror import Mirror
from lakemirror.settings import Settings, SourceSettings
from lakemirror.sinks.versioned import VersionedTable
from tests.builders import (
    create,
    delete,
    make_raw_catalog,
    read,
    collect_sorted_rows,
    update,
)
from tests.one_by_one import ITEM, ITEM_CATALOG


@pytest.fixture
def settings(spark, landing, warehouse, tmp_path):
    export_dir = tmp_path / "export"
    columns_df = make_raw_catalog(spark, ITEM_CATALOG | {"ops.trail": "line text"})
    tables = {
        "information_schema/columns": columns_df,
        "information_schema/tables": columns_df.select(
            "table_schema", "table_name"
        ).distinct(),
        "shop/item": create_local_df(
            spark, [(1, "a"), (2, "b")], "id bigint, name string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(export_dir / name))
    path = tmp_path / "mirror.toml"
    path.write_text(f"""
        change_log = "{landing.folder}"
        warehouse = "{warehouse.location}"
        checkpoints = "{tmp_path / "checkpoints"}"
        tables = ["Shop.Item", "ops.trail"]
        source.export = "{export_dir}"
    """)
    return path


@pytest.fixture
def command(settings, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed output."""

    def run_command(command_line):
        exit_code = main([str(settings), *command_line.split()])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_command


def _read_items(warehouse):
    return collect_sorted_rows(warehouse.target(ITEM.table).read(), "id", "name")


def test_load_sync_validate_repair(command, landing, warehouse):
    assert command("create-targets") == (
        0,
        {"shop.item": "created", "ops.trail": "no_key"},
    )

    landing.add(read({"id": 1, "name": "a"}))
    incomplete_report = {"source_rows": 2, "snapshot_rows": 1, "complete": False}
    assert command("load shop.item") == (1, incomplete_report)

    landing.add(create(1, {"id": 3}), delete(2, {"id": 3}))
    assert command("sync-tables --once") == (0, None)
    exit_code, counts = command("validate shop.item")
    assert (exit_code, counts["missing"], counts["ignored_delete"]) == (1, 1, 1)

    assert command("repair shop.item") == (
        0,
        {"inserted": 1, "updated": 0, "deleted": 1},
    )
    _, unreferenced = command("compact shop.item --keep-versions 1")
    assert len(unreferenced) == 3
    assert command("validate shop.item")[0] == 0
    assert _read_items(warehouse) == [(1, "a"), (2, "b")]


def test_sync_from_latest_then_backfill_from_source(command, landing, warehouse):
    landing.add(update(1, {"id": 1, "name": "before the copy"}))
    command("sync-tables --once --start latest")
    landing.add(update(5, {"id": 2, "name": "after the copy"}))
    command("sync-tables --once --start latest")
    assert _read_items(warehouse) == [(2, "after the copy")]

    assert command("copy shop.item --hand-over 1:3:0")[0] == 0
    assert _read_items(warehouse) == [(1, "a"), (2, "after the copy")]


def test_sync_databases_and_monitor(spark, command, landing, settings):
    landing.add(create(1, {"id": 1, "stock": 4}))
    command("sync-databases --once")
    command("monitor --once")

    mirror = Mirror(spark, Settings.load(settings))
    assert collect_sorted_rows(mirror.databases.read(ITEM.table)) == [(1, None, 4)]
    for table in (
        mirror.monitors.progress,
        mirror.monitors.event_log,
        mirror.monitors.lag,
    ):
        assert collect_sorted_rows(table.read(), "messages") == [(1,)]


def test_publishing_type_widening_and_exact_sync(spark, command, landing, settings):
    settings.write_text(f'publish_in = "from_settings"\n{settings.read_text()}')
    landing.add(
        create(1, {"id": 1, "stock": 2**31}), create(2, {"id": 2}), delete(3, {"id": 2})
    )
    command("sync-tables --once")
    assert command("widen shop.item") == (0, {"stock": "bigint"})
    assert collect_sorted_rows(spark.table("from_settings.shop_item"), "stock") == [
        (None,),
        (2**31,),
    ]

    command("sync-exactly --once")
    cells_df = Mirror(spark, Settings.load(settings)).exact.cells()
    assert collect_sorted_rows(cells_df, "value_text") == [("1",), (str(2**31),)]


def test_report_is_written_to_versioned_table(spark, command, landing):
    landing.add(
        create(1, {"id": 1}), create(2, {"id": 2}), delete(3, {"id": 2}, commit_ms=7)
    )
    _, output = command("report stale_rows")
    assert collect_sorted_rows(VersionedTable(spark, output["location"]).read()) == [
        ("shop", "item", 2, 1, 7)
    ]


def test_unknown_setting_is_reported(settings, capsys):
    settings.write_text(f'delete = "apply"\n{settings.read_text()}')
    with pytest.raises(SystemExit):
        main([str(settings), "create-targets"])
    assert "'delete'" in capsys.readouterr().err


def test_password_is_read_from_environment(spark, monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("SOURCE_PASSWORD", "hunter2")
    source = SourceSettings(
        "jdbc:mysql://db.example", {"user": "u"}, "SOURCE_PASSWORD"
    ).open(spark)
    assert source.options == {"user": "u", "password": "hunter2"}
