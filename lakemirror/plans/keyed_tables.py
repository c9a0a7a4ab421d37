"""Plans that apply batches of inserts, upserts and deletes to a keyed trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lakemirror.jobs.keyed_writes import (
    append_batches,
    apply_batches,
    iter_batch_numbers,
    first_half,
    open_table,
)
from lakemirror.operators.record_writes import DELETE, INSERT, UPSERT, with_key_count
from lakemirror.plans.inputs import InputTables
from lakemirror.session import new_work_folder
from lakemirror.sinks.keyed import KeyedTable

_KEY = ("partition_path", "trip_key")


def keyed_table_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch as a separate commit and return the final trips snapshot."""
    records = _build_trips_table(spark, data_dir).read()
    return records.selectExpr(*_KEY, f"* except (write_id, {', '.join(_KEY)})")


def keyed_table_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history of inserts, updates, deletes and rejections per commit."""
    return _build_trips_table(spark, data_dir).history()


def keyed_table_read_as_of(
    spark: SparkSession, data_dir: str, as_of: int = 2
) -> DataFrame:
    """Apply all batches, then time travel to the trips snapshot after batch ``as_of``."""
    records = _build_trips_table(spark, data_dir).read(as_of)
    return records.select(*_KEY, "batch_no", "ts", "rider", "driver", "fare")


def keyed_table_changes_between(
    spark: SparkSession, data_dir: str, earlier: int = 2, later: int = 5
) -> DataFrame:
    """Return the net changes between two commits, as an incremental read from the earlier one."""
    changes = _build_trips_table(spark, data_dir).changes_between(earlier, later)
    return changes.selectExpr(
        *(*_KEY, "change_kind"),
        *("old.write_id as old_write_id", "new.write_id as new_write_id"),
        *("old.fare as old_fare", "new.fare as new_fare"),
    )


def keyed_table_plain_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each insert batch in a separate run and return the records with per-key counts."""
    writes, location = _prepare_writes_and_location(spark, data_dir)
    inserts = writes.where(col("write_kind") == INSERT)
    for batch_no in iter_batch_numbers(inserts):
        append_batches(
            _open_trips_table(writes, location), inserts.where(f"batch_no = {batch_no}")
        )
    table = _open_trips_table(writes, location)
    records = with_key_count(table.read(), table.layout)
    return records.select("write_id", "batch_no", *_KEY, "rider", "fare", "key_records")


def keyed_table_delete_first_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid inserts and upserts, then delete the first half of the records by key."""
    writes, location = _prepare_writes_and_location(spark, data_dir)
    table = _open_trips_table(writes, location)
    valid_writes = writes.where(table.layout.is_valid_sql)
    records = valid_writes.where(col("write_kind").isin(INSERT, UPSERT))
    table.write(UPSERT, records, batch_no=1)
    table.write(DELETE, first_half(records), batch_no=2)
    return table.read().select(*_KEY, "write_id", "rider", "fare")


def keyed_table_failed_commit(
    spark: SparkSession, data_dir: str, failing: int = 5
) -> DataFrame:
    """Return partition stats after a simulated crash between write and publish, and after a retry."""
    writes, location = _prepare_writes_and_location(spark, data_dir)
    table = _open_trips_table(writes, location)
    attempted_writes = writes.where(f"batch_no <= {failing}")
    for commit in table.prepare(attempted_writes, col("batch_no"), col("write_kind")):
        if commit.report["batch_no"] < failing:
            table.publish(commit)
    stats_after_failure = _partition_stats(KeyedTable(spark, location), "after_failure")
    apply_batches(_open_trips_table(writes, location), writes)
    return stats_after_failure.union(
        _partition_stats(KeyedTable(spark, location), "after_recovery")
    )


def _prepare_writes_and_location(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    return InputTables(spark, data_dir).table("trip_writes"), new_work_folder(
        spark, "trips"
    )


def _open_trips_table(writes: DataFrame, location: str) -> KeyedTable:
    return open_table(writes, location, "trips", *_KEY)


def _build_trips_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    writes, location = _prepare_writes_and_location(spark, data_dir)
    table = _open_trips_table(writes, location)
    apply_batches(table, writes)
    return table


def _partition_stats(table: KeyedTable, stage: str) -> DataFrame:
    return (
        table.read()
        .groupBy(lit(stage).alias("stage"), "partition_path")
        .agg(
            count("*").alias("records"),
            F.max("batch_no").alias("last_batch_no"),
            F.max("write_id").alias("max_write_id"),
        )
    )
