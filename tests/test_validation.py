"""Tests for source-to-target reconciliation and repair."""

from datetime import datetime

import pytest

from lakemirror.frames import create_local_df
from lakemirror.jobs.sync import create_standalone_sync
from lakemirror.jobs.validation import has_drift, repair, summary, validate
from lakemirror.model import UPDATE_TIME_COLUMN
from lakemirror.operators import reconcile, snapshots
from tests.builders import create, delete, make_message_df, collect_sorted_rows, update
from tests.one_by_one import ITEM

_ROW_SCHEMA = "id bigint, name string, stock int"
_TEXT_SCHEMA = "id bigint, a string, b string"


def test_row_comparison_is_null_safe(spark):
    source_rows = [(1, None, 1), (2, None, None), (3, "a", 1), (4, "", 1)]
    target_rows = [(1, None, 1), (2, "null", 0), (3, "A", 1), (5, None, None)]
    findings_df = reconcile.compare_rows(
        create_local_df(spark, source_rows, _ROW_SCHEMA),
        create_local_df(spark, target_rows, _ROW_SCHEMA),
        ["id"],
    )
    assert collect_sorted_rows(findings_df, "id", "finding", "differing_columns") == [
        (2, "different", "name,stock"),
        (3, "different", "name"),
        (4, "missing", None),
        (5, "extra", None),
    ]


def test_checksums_detect_values_swapped_between_rows_or_columns(spark):
    source_rows = [
        (-1, "x", "y"),
        (-2, "z", None),
        (0, "x", ""),
        (1, "y", ""),
        (10, "x", None),
    ]
    target_rows = [
        (-2, "z", None),
        (-1, "x", "y"),
        (0, "y", ""),
        (1, "x", ""),
        (10, None, "x"),
    ]
    input_dfs = (
        create_local_df(spark, rows, _TEXT_SCHEMA)
        for rows in (source_rows, [*target_rows, (29, None, None)])
    )
    ranges_df = reconcile.compare_ranges(*input_dfs, "id", width=10)
    assert collect_sorted_rows(
        ranges_df, "range_start", "source_rows", "target_rows", "matches"
    ) == [
        (-10, 2, 2, True),
        (0, 2, 2, False),
        (10, 1, 1, False),
        (20, 0, 1, False),
    ]


@pytest.mark.parametrize("size", [0, 1, 5, 16, 17, 100])
def test_key_ranges_are_balanced_for_small_tables_with_large_keys(spark, size):
    ranges_df = snapshots.key_ranges(spark.range(2**62, 2**62 + size), "id", 16)
    counts = dict(collect_sorted_rows(ranges_df, "range_no", "row_count"))
    assert list(counts) == list(range(1, min(size, 16) + 1))
    assert sum(counts.values()) == size
    assert all(abs(count - size / 16) <= 1 for count in counts.values())


def test_probe_preserves_nulls_in_first_row(spark):
    df = create_local_df(spark, [(2, "b", 1), (1, None, 1)], _ROW_SCHEMA)
    assert collect_sorted_rows(snapshots.probe(df, "id", ["name"])) == [(2, 1, 2, None)]
    assert collect_sorted_rows(snapshots.probe(df.where("id > 2"), "id", ["name"])) == [
        (0, None, None, None)
    ]


def test_repaired_rows_get_new_timestamps_and_ignore_late_events(
    spark, warehouse, tmp_path
):
    sync_time = datetime(2024, 1, 1)
    repair_time = datetime(2024, 1, 2)
    events = [
        *(create(key, {"id": key, "name": "a"}) for key in (1, 2, 3, 4)),
        delete(9, {"id": 4}),
    ]
    messages_df = make_message_df(spark, events)
    sync = create_standalone_sync(warehouse, [ITEM], stamp=sync_time)
    sync.apply(messages_df)
    target = warehouse.target(ITEM.table)
    source_df = create_local_df(
        spark, [(1, "a", None), (2, None, 7), (5, "e", None)], _ROW_SCHEMA
    )

    report = validate(target, source_df, str(tmp_path / "report"), messages_df)
    expected_findings = {2: "different", 3: "extra", 4: "ignored_delete", 5: "missing"}
    assert (
        dict(collect_sorted_rows(report.read(), "id", "finding")) == expected_findings
    )
    assert report.commit().report == {"source_rows": 3, "target_rows": 4}
    assert has_drift(summary(report))

    assert repair(target, source_df, repair_time) == {
        "inserted": 1,
        "updated": 1,
        "deleted": 2,
    }
    version = target.table.commit().version
    assert not any(repair(target, source_df).values())
    assert target.table.commit().version == version
    assert collect_sorted_rows(target.read()) == [
        (1, "a", None, str(sync_time)),
        (2, None, 7, str(repair_time)),
        (5, "e", None, str(repair_time)),
    ]

    sync.apply(make_message_df(spark, [*events, update(10, {"id": 5, "stock": 1})]))
    assert collect_sorted_rows(target.read().drop(UPDATE_TIME_COLUMN)) == [
        (1, "a", None),
        (2, None, 7),
        (5, "e", 1),
    ]
