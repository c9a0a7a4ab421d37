"""Tests for the copy-on-write keyed table against a dict-based reference implementation."""

import random
from itertools import groupby, islice

import pytest
from pyspark.sql.functions import col, lit

from lakemirror.frames import create_local_df
from lakemirror.jobs.keyed_writes import (
    append_batches,
    apply_batches,
    iter_batch_numbers,
    first_half,
    open_table,
)
from lakemirror.operators.record_writes import with_key_count
from tests.builders import in_order, collect_sorted_rows

_WRITE_SCHEMA = "write_id bigint, batch_no int, write_kind string, day string, trip string, fare double"
_DAYS = ["2024/01/01", "2024/01/02", "Odd day?", "__HIVE_DEFAULT_PARTITION__", "", None]


def _generate_random_writes(write_kinds, seed=1):
    rng = random.Random(seed)
    writes = [
        (
            1000 * batch_no + i,
            batch_no,
            kind,
            rng.choice(_DAYS),
            rng.choice(["hot", "hot", "hot", "HOT", "a", "b", "c", "d", "", None]),
            rng.choice([None, 1.5, 2.5]),
        )
        for batch_no, kind in enumerate(write_kinds, start=1)
        for i in range(rng.choice([2, 30]))
    ]
    return writes + rng.choices(writes, k=20)


def _apply_writes_sequentially(writes):
    """Apply writes in memory and return the expected snapshot and history row for each batch."""
    records, snapshots, history = {}, {}, []
    for (batch_no, kind), group in groupby(
        in_order(set(writes)), lambda write: write[1:3]
    ):
        batch = list(group)
        valid_writes = [write for write in batch if all(write[3:5])]
        latest_by_key = {write[3:5]: (*write[:2], *write[3:]) for write in valid_writes}
        matched_count = len(latest_by_key.keys() & records.keys())
        if kind == "delete":
            records = {
                key: record
                for key, record in records.items()
                if key not in latest_by_key
            }
            metrics = (0, 0, matched_count, len(latest_by_key) - matched_count)
        else:
            records = records | latest_by_key
            metrics = (len(latest_by_key) - matched_count, matched_count, 0, 0)
        snapshots[batch_no] = in_order(records.values())
        history.append(
            (
                batch_no,
                kind,
                len(batch),
                len(batch) - len(valid_writes),
                *metrics,
                len(records),
            )
        )
    return snapshots, history


@pytest.fixture
def trips(spark, tmp_path):
    """Return a factory that reopens the table on each call to simulate a separate run."""
    empty_df = create_local_df(spark, [], _WRITE_SCHEMA)
    return lambda: open_table(empty_df, str(tmp_path), "trips", "day", "trip")


@pytest.mark.parametrize("runs", [[20], [1, 2, 5, 20]], ids=["backlog", "in_steps"])
def test_commit_snapshots_and_metrics_match_reference(spark, trips, runs):
    writes = _generate_random_writes(["insert", "upsert", "delete", "upsert"] * 5)
    writes_df, (snapshots, history) = create_local_df(
        spark, writes, _WRITE_SCHEMA
    ), _apply_writes_sequentially(writes)
    for last_batch in runs:
        apply_batches(trips(), writes_df.where(f"batch_no <= {last_batch}"))

    table = trips()
    assert collect_sorted_rows(table.history()) == history
    assert {
        batch_no: collect_sorted_rows(table.read(batch_no)) for batch_no in snapshots
    } == snapshots
    assert table.read(as_of=0).isEmpty()
    invalid_ids = {write[:1] for write in writes if not all(write[3:5])}
    assert collect_sorted_rows(table.rejected(), "write_id") == sorted(invalid_ids)
    partition_records = [record for record in snapshots[20] if record[2] == "Odd day?"]
    assert collect_sorted_rows(table.read(partitions=["Odd day?"])) == partition_records


def test_unpublished_commits_are_invisible_and_retry_is_idempotent(
    spark, trips, tmp_path
):
    writes = _generate_random_writes(["insert", "upsert", "delete"], seed=5)
    writes_df, (snapshots, history) = create_local_df(
        spark, writes, _WRITE_SCHEMA
    ), _apply_writes_sequentially(writes)
    table = trips()
    first_commit, _, third_commit = table.prepare(
        writes_df, col("batch_no"), col("write_kind")
    )
    table.publish(first_commit)
    with pytest.raises(ValueError, match="not the next"):
        table.publish(third_commit)
    file_contents = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert collect_sorted_rows(trips().read()) == snapshots[1]

    for _ in range(2):
        apply_batches(trips(), writes_df)
    assert collect_sorted_rows(trips().read()) == snapshots[3]
    assert collect_sorted_rows(trips().history()) == history
    assert all(path.read_bytes() == content for path, content in file_contents.items())


def test_upsert_replaces_all_appended_records_with_same_key(spark, trips):
    inserts = [
        (write_id, 1, "insert", "mon", trip, 1.0)
        for write_id, trip in enumerate("aabbc")
    ]
    append_batches(trips(), create_local_df(spark, inserts * 2, _WRITE_SCHEMA))
    apply_batches(
        trips(),
        create_local_df(spark, [(9, 2, "upsert", "mon", "a", 2.0)], _WRITE_SCHEMA),
    )

    table = trips()
    key_counts_df = with_key_count(table.read(), table.layout)
    assert collect_sorted_rows(key_counts_df, "write_id", "key_records") == [
        (2, 2),
        (3, 2),
        (4, 1),
        (9, 1),
    ]
    assert collect_sorted_rows(table.history(), "batch_no", "rows_after") == [
        (1, 5),
        (2, 4),
    ]


def test_delete_by_key_rewrites_only_affected_partitions(spark, trips):
    writes = [(1, 1, "insert", "mon", "a", 1.0), (2, 1, "insert", "tue", "a", 2.0)]
    table = trips()
    apply_batches(table, create_local_df(spark, writes, _WRITE_SCHEMA))
    unaffected_files = table.read(partitions=["tue"]).inputFiles()

    keys_df = create_local_df(
        spark, [("mon", "a"), ("tue", "unknown")], "day string, trip string"
    )
    table.write("delete", keys_df, batch_no=2)
    assert table.read().inputFiles() == unaffected_files


def test_single_key_upsert_rewrites_only_one_file_in_partition(spark, trips):
    table = trips()
    select_exprs = ("'mon' as day", "string(id) as trip", "id as write_id")
    table.write("insert", spark.range(5000).selectExpr(*select_exprs), batch_no=1)
    files_before = set(table.read().inputFiles())
    table.write(
        "upsert", spark.range(1).selectExpr(*select_exprs, "9.5 as fare"), batch_no=2
    )

    assert (
        len(files_before - set(table.read().inputFiles())) == 1 < len(files_before) / 2
    )
    assert collect_sorted_rows(
        table.read(partitions=["mon"]), "count(*)", "sum(fare)"
    ) == [(5000, 9.5)]


def test_large_backlog_is_processed_incrementally(spark, trips):
    batch_per_row_exprs = (
        "id as write_id",
        "int(id) as batch_no",
        "string(id) as day",
        "'a' as trip",
    )
    writes_df = spark.range(1_100_000).selectExpr(*batch_per_row_exprs)
    table = trips()
    table.publish(next(table.prepare(writes_df, col("batch_no"), lit("upsert"))))

    assert collect_sorted_rows(table.read(), "day") == [("0",)]
    assert list(islice(iter_batch_numbers(writes_df), 1500)) == [*range(1500)]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hot_key_exprs = ("1 as batch_no", "'mon' as day", "'hot' as trip")
    writes_df = session.range(50_000).selectExpr("id as write_id", *hot_key_exprs)
    table = open_table(writes_df, str(tmp_path), "trips", "day", "trip")
    append_batches(table, writes_df)

    assert table.read().count() == 50_000
    assert len(table.read().inputFiles()) > 2


def test_changes_between_commits(spark, trips):
    batches = [
        (1, "insert", "abc"),
        (2, "delete", "ab"),
        (3, "upsert", "bd"),
        (4, "delete", "d"),
    ]
    writes = [
        (n, n, kind, "mon", trip, 1.0) for n, kind, keys in batches for trip in keys
    ]
    apply_batches(trips(), create_local_df(spark, writes, _WRITE_SCHEMA))

    changes_df = trips().changes_between(1, 3)
    assert collect_sorted_rows(
        changes_df, "trip", "change_kind", "old.write_id", "new.write_id"
    ) == [
        ("a", "delete", 1, None),
        ("b", "update", 1, 3),
        ("d", "insert", None, 3),
    ]


@pytest.mark.parametrize("kinds", [["merge"], ["insert", "delete"]])
def test_rejects_batch_with_unknown_or_mixed_write_kinds(spark, trips, kinds):
    writes_df = create_local_df(
        spark, [(1, 1, kind, "mon", "a", 1.0) for kind in kinds], _WRITE_SCHEMA
    )
    with pytest.raises(ValueError, match="one kind"):
        apply_batches(trips(), writes_df)


@pytest.mark.parametrize("size", [0, 1, 7])
def test_first_half_is_rounded_down(spark, size):
    sort_keys = [(i // 2, 10**i % 97) for i in range(size)]
    first_half_df = first_half(
        create_local_df(spark, sort_keys * 2, "batch_no int, write_id bigint")
    )
    assert (
        collect_sorted_rows(first_half_df.distinct()) == sorted(sort_keys)[: size // 2]
    )
