"""Apply numbered batches of inserts, upserts and deletes to a keyed table.

``writes`` contains the record columns, the batch number in ``__batch`` and the operation type in
``__kind``. Multiple batches are processed together, so a backlog scans the stored records once.
Writes are aggregated to one row per key and batch before being compared across batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lag, lead, max_by, struct

from lakemirror.functions.names import folder_name_sql
from lakemirror.functions.sql_text import identifier
from lakemirror.operators.skew import join_skewed

INSERT = "insert"
UPSERT = "upsert"
DELETE = "delete"
# An insert that skips the key lookup: faster, but duplicates any key that already exists.
APPEND = "append"
WRITE_KINDS = (INSERT, UPSERT, DELETE, APPEND)

BATCH = "__batch"
KIND = "__kind"
FOLDER = "__folder"
# A record is valid for the batch range [SINCE, UNTIL); null means unbounded.
SINCE, UNTIL = "__since", "__until"
# The folder for writes with a missing key; cannot collide with any ``folder_name`` result.
REJECTED_PARTITION = "-rejected"
# Separates the partition name from the bucket number.
BUCKET_SEPARATOR = "~"
DEFAULT_BUCKETS = 4


class RecordLayout(NamedTuple):
    """A record's key columns and the ordering columns that determine the latest write.

    Each partition is hashed by key into ``buckets`` folders, which are rewritten independently.
    """

    partition_column: str
    key_column: str
    order: Sequence[str]
    buckets: int = DEFAULT_BUCKETS

    @property
    def key(self) -> list[str]:
        return [self.key_column, self.partition_column]

    @property
    def is_valid_sql(self) -> str:
        """SQL predicate checking that no key column is null or empty. Never evaluates to null."""
        return " and ".join(
            f"coalesce(string({identifier(name)}), '') != ''" for name in self.key
        )

    @property
    def folder_sql(self) -> str:
        folder = folder_name_sql(f"string({identifier(self.partition_column)})")
        bucket = f"pmod(xxhash64({identifier(self.key_column)}), {self.buckets})"
        return f"if({self.is_valid_sql}, {folder} || '{BUCKET_SEPARATOR}' || {bucket}, '{REJECTED_PARTITION}')"


def count_writes(
    writes: DataFrame, stored: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Count distinct ``writes`` and ``keys`` per batch, operation type and folder.

    ``found`` counts the keys that exist just before the batch, and ``replaced`` counts their
    records. Only the key and ordering columns are read.
    """
    stored_key_counts = stored.groupBy(*layout.key).agg(expr("count(*) as __stored"))
    replaced_sql = f"""case
        when {KIND} = '{APPEND}' then 0
        when __previous is null then coalesce(__stored, 0)
        else int(__previous != '{DELETE}') end"""
    aggregates = (
        "sum(__writes) as writes",
        "count(*) as keys",
        f"count_if({replaced_sql} > 0) as found",
        f"sum({replaced_sql}) as replaced",
    )
    return (
        writes.groupBy(*layout.key, BATCH, KIND)
        .agg(count_distinct(struct(*layout.order)).alias("__writes"))
        .withColumn("__previous", lag(KIND).over(_key_window_by_batch(layout)))
        .join(stored_key_counts, layout.key, "left")
        .groupBy(BATCH, KIND, expr(layout.folder_sql).alias(FOLDER))
        .agg(*map(expr, aggregates))
    )


def merge_records(
    writes: DataFrame, stored: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Return the stored and newly written records, each with the batch range it is valid for."""
    valid_writes = writes.where(layout.is_valid_sql)
    record = struct(*map(identifier, stored.columns))
    new_records = (
        valid_writes.groupBy(*layout.key, BATCH, KIND)
        .agg(max_by(record, struct(*layout.order)).alias("__record"))
        .withColumn(UNTIL, lead(BATCH).over(_key_window_by_batch(layout)))
        .where(f"{KIND} != '{DELETE}'")
        .selectExpr("__record.*", f"{BATCH} as {SINCE}", UNTIL)
    )
    first_writes = valid_writes.groupBy(*layout.key).agg(F.min(BATCH).alias(UNTIL))
    existing = stored.join(first_writes, layout.key, "left")
    rejected = appended_records(writes.where(f"not ({layout.is_valid_sql})"))
    return new_records.unionByName(existing, allowMissingColumns=True).unionByName(
        rejected
    )


def appended_records(writes: DataFrame) -> DataFrame:
    """Return each distinct write as a record that is valid only for its own batch."""
    return writes.distinct().selectExpr(
        f"* except ({BATCH}, {KIND})", f"{BATCH} as {SINCE}", f"{BATCH} + 1 as {UNTIL}"
    )


def net_changes(old: DataFrame, new: DataFrame, layout: RecordLayout) -> DataFrame:
    """Diff two table states, returning each changed key with ``change_kind``, ``old``, ``new``."""
    key_columns = [identifier(name) for name in layout.key]
    is_same_write = " and ".join(
        f"old.{identifier(name)} <=> new.{identifier(name)}" for name in layout.order
    )
    change_kind = f"""case
        when old is null then 'insert'
        when new is null then 'delete'
        when not ({is_same_write}) then 'update' end"""
    return (
        old.selectExpr(*key_columns, "struct(*) as old")
        .join(new.selectExpr(*key_columns, "struct(*) as new"), layout.key, "full")
        .selectExpr("*", f"{change_kind} as change_kind")
        .where("change_kind is not null")
    )


def with_key_count(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add ``key_records``, the record count per key. Appends can create duplicate keys."""
    keyed = records.withColumn("__key", struct(*layout.key))
    duplicate_keys = (
        keyed.groupBy("__key").count().where("count > 1").toDF("__key", "key_records")
    )
    salt_by = ", ".join(map(identifier, layout.order))
    joined = join_skewed(
        keyed, duplicate_keys, "__key", salt_by, "left", counted_in="key_records"
    )
    return joined.drop("__key").fillna({"key_records": 1})


def _key_window_by_batch(layout: RecordLayout) -> WindowSpec:
    return Window.partitionBy(*layout.key).orderBy(BATCH)
