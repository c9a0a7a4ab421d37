"""Tests for syncing entire databases."""

import pytest

from lakemirror.model import BatchId, TableName
from lakemirror.sinks.commits import CommitLog
from lakemirror.streaming.database_sync import DatabaseMirror
from tests.builders import (
    make_column_catalog,
    create,
    delete,
    make_message_df,
    collect_sorted_rows,
    make_schema_event,
    update,
)
from tests.one_by_one import ITEM, ITEM_CATALOG, expected_items, generate_random_log


def test_each_table_is_read_with_its_own_schema(spark, landing, crashing_run, tmp_path):
    other_tables = {
        "shop.till": "*code text",
        "shop.keyless": "x int",
        "other.item": "*id int",
    }
    log = generate_random_log(seed=2)
    landing.add(*log[::2], update(9, {"code": "A", "cash": "1.5"}, table="shop.till"))
    landing.add(
        *log[1::2],
        make_schema_event(5, "ALTER TABLE till ADD cash DOUBLE", table="SHOP.Till"),
        create(1, {"id": 1}, table="other.item"),
    )
    mirror = DatabaseMirror(spark, str(tmp_path / "mirror"))
    mirror.start(make_column_catalog(spark, ITEM_CATALOG | other_tables), ["Shop"])
    crashing_run.for_each_batch(landing.stream(), mirror.apply)

    assert collect_sorted_rows(mirror.read(ITEM.table)) == expected_items(log)
    till_df = mirror.read(TableName("shop", "till"))
    assert (till_df.dtypes, collect_sorted_rows(till_df)) == (
        [("code", "string"), ("cash", "double")],
        [("A", 1.5)],
    )
    assert set(collect_sorted_rows(mirror.cells(), "db", "tbl")) == {
        ("shop", "item"),
        ("shop", "till"),
    }
    with pytest.raises(LookupError):
        mirror.read(TableName("shop", "keyless"))


def test_tables_added_later_are_backfilled(spark, landing, run, tmp_path, monkeypatch):
    def run_sync(tables, databases=None):
        mirror = DatabaseMirror(spark, str(tmp_path / "mirror"))
        mirror.start(make_column_catalog(spark, tables), databases)
        run.for_each_batch(landing.stream(), mirror.apply)
        return mirror

    initial_catalog = ITEM_CATALOG | {"crm.lead": "*id int"}
    landing.add(
        *(create(1, {"id": 1}), delete(2, {"id": 1}), "{"),
        make_schema_event(3, "ALTER TABLE lead ADD score INT", table="crm.lead"),
        create(4, {"id": 2, "score": 9}, table="crm.lead"),
        create(5, {"id": None}, table="crm.lead"),
        create(6, {"code": "A"}, table="shop.till"),
        create(7, {"id": 3}, table="no.catalog"),
    )
    assert (
        run_sync(initial_catalog, ["shop"])
        .set_aside()
        .where("reason is not null")
        .count()
        == 6
    )

    landing.add(create(8, {"id": 4}, table="crm.lead"))
    full_catalog = initial_catalog | {"shop.till": "*code text"}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatabaseMirror, "_store", lambda *_: 1 / 0)
        run_sync(full_catalog)
    mirror = run_sync(full_catalog)

    assert collect_sorted_rows(mirror.read(TableName("crm", "lead"))) == [
        (2, 9),
        (4, None),
    ]
    assert collect_sorted_rows(mirror.overview()) == [
        ("crm", "lead", 2, 2, 3, 1, 1),
        ("no", "catalog", None, 0, 0, 0, 1),
        ("shop", "item", 1, 1, 1, 0, 0),
        ("shop", "till", 2, 1, 1, 1, 0),
    ]
    quarantined_rows = collect_sorted_rows(
        mirror.set_aside().where("reason is not null"), "msg_id", "reason"
    )
    assert quarantined_rows == [(3, "broken"), (6, "no_row_key"), (8, "unrouted")]


def test_table_added_after_partially_committed_batch_loses_no_events(
    spark, tmp_path, monkeypatch
):
    def run_sync(*tables):
        mirror = DatabaseMirror(spark, str(tmp_path))
        mirror.start(make_column_catalog(spark, dict.fromkeys(tables, "*k int")))
        log = [create(1, {"k": 1}, table="db.old"), create(2, {"k": 2}, table="db.new")]
        mirror.apply(make_message_df(spark, log), BatchId("stream", 0))
        return mirror

    def fail_on_quarantine_commit(
        commit_log, commit, original_publish=CommitLog.publish
    ):
        if "/set_aside/" in commit_log.folder and commit.segments:
            raise InterruptedError("lost before the kept messages were committed")
        return original_publish(commit_log, commit)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "publish", fail_on_quarantine_commit)
        run_sync("db.old")
    assert collect_sorted_rows(
        run_sync("db.old", "db.new").cells(), "tbl", "long_value"
    ) == [("new", 2), ("old", 1)]
