"""Tests for versioned tables: atomic commits, idempotent batch writes and time travel."""

import pytest
from pyspark.sql import functions as F

from lakemirror.frames import create_local_df
from lakemirror.model import BatchId
from lakemirror.sinks.versioned import MergeOnReadSpec, VersionedTable
from tests.builders import collect_sorted_rows
from tests.explain import get_query_plan

_SCHEMA = "key bigint, total bigint"


def _make_totals_table(spark, path, partition_by=None):
    def sum_by_key(df, _):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return VersionedTable(
        spark, str(path), partition_by, MergeOnReadSpec(["key"], sum_by_key)
    )


def test_uncommitted_rows_are_not_visible(spark, tmp_path):
    table = _make_totals_table(spark, tmp_path)
    table.append(create_local_df(spark, [(1, 1)], _SCHEMA))
    uncommitted_segment = table.write(create_local_df(spark, [(2, 2)], _SCHEMA))

    assert collect_sorted_rows(_make_totals_table(spark, tmp_path).read()) == [(1, 1)]
    assert table.unused_folders(keep_versions=1) == [
        f"{tmp_path}/{uncommitted_segment.folder}"
    ]


def test_replayed_batch_does_not_create_commit(spark, tmp_path):
    df = create_local_df(spark, [(1, 1)], _SCHEMA)
    for batch_id in (BatchId("a", 0), BatchId("a", 0), BatchId("b", 0)):
        _make_totals_table(spark, tmp_path).append(df, batch_id)

    assert _make_totals_table(spark, tmp_path).commit().version == 2
    assert collect_sorted_rows(_make_totals_table(spark, tmp_path).read()) == [(1, 2)]


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    head = _make_totals_table(spark, tmp_path).create(_SCHEMA)
    _make_totals_table(spark, tmp_path).log.publish(head.successor("first"))
    with pytest.raises(FileExistsError):
        _make_totals_table(spark, tmp_path).log.publish(head.successor("second"))
    assert _make_totals_table(spark, tmp_path).commit().operation == "first"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        _make_totals_table(spark, tmp_path).read()


def test_compaction_merges_segments_and_preserves_old_versions(spark, tmp_path):
    table = _make_totals_table(spark, tmp_path)
    for _ in range(9):
        table.append(create_local_df(spark, [(None, 1), (2, 10)], _SCHEMA))

    assert len(table.commit().segments) < 4
    assert collect_sorted_rows(table.read()) == [(None, 9), (2, 90)]
    assert len(table.compact().segments) == 1
    assert collect_sorted_rows(table.read()) == [(None, 9), (2, 90)]
    assert collect_sorted_rows(table.read(version=3)) == [(None, 3), (2, 30)]


def test_merge_on_read_avoids_shuffling_large_segment(spark, tmp_path):
    table = _make_totals_table(spark, tmp_path)
    table.append(spark.range(100_000).selectExpr("nullif(id, 0) as key", "1L as total"))
    table.append(create_local_df(spark, [(None, 1), (7, 2), (-1, 5)], _SCHEMA))

    df = table.read()
    assert "LeftAnti, BuildRight" in get_query_plan(df)
    assert df.count() == 100_001
    assert collect_sorted_rows(df.where("total > 1")) == [(None, 2), (-1, 5), (7, 3)]


def test_partitions_are_compacted_incrementally_and_then_read_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakemirror.sinks.versioned._ABSORBED_BYTES", 1)
    table = _make_totals_table(spark, tmp_path, "key % 3")

    def get_partitions_requiring_shuffle():
        return [
            name
            for name in "012"
            if "Exchange" in get_query_plan(table.read(partitions=[name]))
        ]

    for _ in range(3):
        table.append(spark.range(30).selectExpr("id as key", "1L as total"))
    for uncompacted_partitions in (["1", "2"], ["2"], []):
        table.append(create_local_df(spark, [], _SCHEMA))
        assert get_partitions_requiring_shuffle() == uncompacted_partitions
    table.append(create_local_df(spark, [(4, 10)], _SCHEMA))

    assert get_partitions_requiring_shuffle() == ["1"]
    assert collect_sorted_rows(table.read()) == [
        (key, 13 if key == 4 else 3) for key in range(30)
    ]


def test_single_partition_can_be_overwritten_and_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="key")
    table.overwrite(create_local_df(spark, [(1, 1), (2, 1)], _SCHEMA))
    table.overwrite(
        create_local_df(spark, [(2, 5)], _SCHEMA), keep_other_partitions=True
    )

    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 5)]
    assert collect_sorted_rows(table.read(partitions=["2"])) == [(2, 5)]
