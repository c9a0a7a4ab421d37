"""A copy-on-write keyed table that supports batch inserts, upserts and deletes."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, struct
from pyspark.sql.types import StructType

from lakemirror.frames import (
    cached,
    collect_bounded,
    conformed_columns,
    create_local_df,
)
from lakemirror.functions.names import folder_name
from lakemirror.model import BatchId
from lakemirror.operators.lookup import join_lookup
from lakemirror.operators.record_writes import (
    APPEND,
    BATCH,
    BUCKET_SEPARATOR,
    DELETE,
    FOLDER,
    KIND,
    REJECTED_PARTITION,
    SINCE,
    UNTIL,
    WRITE_KINDS,
    RecordLayout,
    appended_records,
    merge_records,
    net_changes,
    count_writes,
)
from lakemirror.session import checkpoint_df
from lakemirror.sinks.commits import Commit, Segment
from lakemirror.sinks.versioned import VersionedTable

HISTORY_FIELDS = (
    "batch_no int, write_kind string, writes bigint, rejected bigint, inserted bigint,"
    " updated bigint, deleted bigint, not_found bigint, rows_after bigint"
)

_WRITER_ID = "batches"
_BATCHES_PER_JOB = 16


class _Batch(NamedTuple):
    number: int
    kind: str


class KeyedTable:
    """An existing keyed table at ``location``.

    A commit rewrites only the buckets it changes, so reads are plain scans. The caller assigns
    batch numbers; batches at or below the last published number are skipped.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        properties = VersionedTable(spark, location).commit().properties
        self.name: str = properties["name"]
        self.layout = RecordLayout(*properties["layout"])
        self.table = VersionedTable(
            spark, location, self.layout.folder_sql, sort_by=[self.layout.key_column]
        )

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        location: str,
        name: str,
        schema: StructType,
        layout: RecordLayout,
    ) -> KeyedTable:
        """Open the table, creating it first if it does not exist."""
        VersionedTable(spark, location).create(
            schema, {"name": name, "layout": layout, "rows": 0}
        )
        return cls(spark, location)

    def write(self, write_kind: str, df: DataFrame, batch_no: int) -> None:
        """Apply ``df`` as a single batch. Deletes require only the key columns."""
        self.apply(df, lit(batch_no), lit(write_kind))

    def apply(self, writes_df: DataFrame, batch_col: Column, kind_col: Column) -> None:
        """Publish one commit per uncommitted batch in ``writes_df``, in ascending batch order."""
        for commit in self.prepare(writes_df, batch_col, kind_col):
            self.publish(commit)

    def prepare(
        self, writes_df: DataFrame, batch_col: Column, kind_col: Column
    ) -> Iterator[Commit]:
        """Write the data files for :meth:`apply` and yield the unpublished commits."""
        commit = self.table.commit()
        columns = conformed_columns(writes_df, StructType.fromJson(commit.schema))
        pending_df = writes_df.select(
            *columns, batch_col.cast("bigint").alias(BATCH), kind_col.alias(KIND)
        )
        while batches := _next_batches(pending_df, commit.progress.get(_WRITER_ID)):
            for _, batch_group in groupby(batches, lambda batch: batch.kind == APPEND):
                commits = self._prepare_together(commit, list(batch_group), pending_df)
                yield from commits
                commit = commits[-1]
            if len(batches) < _BATCHES_PER_JOB:
                return

    def publish(self, commit: Commit) -> None:
        """Make a prepared commit visible to readers. All earlier commits must already be published."""
        if commit.version != self.table.commit().version + 1:
            raise ValueError(
                f"commit {commit.version} is not the next one of {self.name}"
            )
        self.table.log.publish(commit)

    def read(
        self, as_of: int | None = None, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table as of batch ``as_of`` (default: latest), optionally pruned to ``partitions``."""
        commit = self._commit_as_of(as_of)
        folders = list(_segments_by_folder(commit))
        if partitions is not None:
            partition_names = set(map(folder_name, partitions))
            folders = [
                name
                for name in folders
                if name.rpartition(BUCKET_SEPARATOR)[0] in partition_names
            ]
        return self.table.scan(commit, folders)

    def rejected(self) -> DataFrame:
        """Return the writes that were quarantined because of a missing key."""
        return self.table.read(partitions=[REJECTED_PARTITION])

    def history(self) -> DataFrame:
        """Return the write metrics recorded with each published batch."""
        reports_df = self.table.reports(HISTORY_FIELDS).where("batch_no is not null")
        return reports_df.drop("version", "operation")

    def changes_between(self, start_batch_no: int, end_batch_no: int) -> DataFrame:
        """Return the ``net_changes`` between two batches without reading unchanged partitions."""
        start_commit = self._commit_as_of(start_batch_no)
        end_commit = self._commit_as_of(end_batch_no)
        before = _segments_by_folder(start_commit)
        after = _segments_by_folder(end_commit)
        changed_folders = [
            name for name in before | after if before.get(name) != after.get(name)
        ]
        snapshot_dfs = (
            self.table.scan(commit, changed_folders)
            for commit in (start_commit, end_commit)
        )
        return net_changes(*snapshot_dfs, self.layout)

    def _prepare_together(
        self, base_commit: Commit, batches: Sequence[_Batch], pending_df: DataFrame
    ) -> list[Commit]:
        """Prepare commits for consecutive batches that are either all appends or all non-appends."""
        writes_df = pending_df.where(
            f"{BATCH} between {batches[0].number} and {batches[-1].number}"
        )
        is_append = batches[0].kind == APPEND
        with cached(writes_df):
            batch_folders_df = writes_df.selectExpr(
                BATCH, f"{self.layout.folder_sql} as {FOLDER}"
            ).distinct()
            existing_df = self.table.scan(
                base_commit,
                _batches_by_folder(
                    batch_folders_df,
                    () if is_append else _segments_by_folder(base_commit),
                ),
            )
            counts_df = checkpoint_df(count_writes(writes_df, existing_df, self.layout))
            # A batch changes every folder it targets, except where a delete matches no records.
            is_changed = f"{KIND} != '{DELETE}' or found > 0 or {FOLDER} = '{REJECTED_PARTITION}'"
            changed_folders_df = counts_df.where(is_changed).select(BATCH, FOLDER)
            if is_append:
                segments = self._write_folders(
                    appended_records(writes_df), changed_folders_df
                )
            else:
                segments = self._write_folders(
                    merge_records(writes_df, existing_df, self.layout),
                    changed_folders_df,
                )

        all_folders = {
            name
            for segment in (*base_commit.segments, *segments.values())
            for name in segment.partitions
        }
        rewrites_by_folder = _batches_by_folder(
            changed_folders_df, () if is_append else all_folders - {REJECTED_PARTITION}
        )
        totals_by_batch = _batch_totals(counts_df)
        commits = [base_commit]
        for batch in batches:
            replaced_folders = [
                name
                for name, batch_numbers in rewrites_by_folder.items()
                if batch.number in batch_numbers
            ]
            totals = totals_by_batch[batch.number]
            new_segment = segments.get(batch.number)
            commits.append(
                _next_commit(commits[-1], batch, totals, replaced_folders, new_segment)
            )
        return commits[1:]

    def _write_folders(
        self, records_df: DataFrame, changed_folders_df: DataFrame
    ) -> dict[int, Segment]:
        """Write the resulting records of the folders each batch changed, as one segment per batch."""
        bucketed_df = records_df.withColumn(FOLDER, expr(self.layout.folder_sql))
        salt_col = struct(*self.layout.order)
        versions_df = join_lookup(
            bucketed_df, changed_folders_df, [FOLDER], salt_by=salt_col
        ).where(
            f"coalesce({BATCH} >= {SINCE}, true) and coalesce({BATCH} < {UNTIL}, true)"
        )
        return self.table.write_numbered(
            versions_df.drop(FOLDER, SINCE, UNTIL), BATCH, rebalance=True
        )

    def _commit_as_of(self, batch_no: int | None) -> Commit:
        return next(
            commit
            for commit in self.table.log.newest_first()
            if batch_no is None or commit.progress.get(_WRITER_ID, batch_no) <= batch_no
        )


def _segments_by_folder(commit: Commit) -> dict[str, list[str]]:
    """Map each bucket folder to its segment directories, excluding the rejected partition."""
    partition_segments = commit.holders().items()
    return {
        name: [segment.folder for segment in segments]
        for name, segments in partition_segments
        if name != REJECTED_PARTITION
    }


def _next_batches(pending_df: DataFrame, last_batch_no: int | None) -> list[_Batch]:
    """Return up to ``_BATCHES_PER_JOB`` batches after ``last_batch_no``, regardless of backlog size."""
    remaining_df = (
        pending_df
        if last_batch_no is None
        else pending_df.where(f"{BATCH} > {last_batch_no}")
    )
    kind_bounds = expr(f"array(min(coalesce({KIND}, '')), max(coalesce({KIND}, '')))")
    batches = (
        remaining_df.groupBy(BATCH)
        .agg(kind_bounds)
        .orderBy(BATCH)
        .take(_BATCHES_PER_JOB)
    )
    for batch_no, (min_kind, max_kind) in batches:
        if min_kind != max_kind or min_kind not in WRITE_KINDS:
            raise ValueError(
                f"batch {batch_no} must be of one kind out of {WRITE_KINDS}"
            )
    return [_Batch(batch_no, kind) for batch_no, (kind, _) in batches]


def _batches_by_folder(
    batch_folders_df: DataFrame, folders: Collection[str]
) -> dict[str, list[int]]:
    """Map each of ``folders`` to the batches in the current job that target it.

    The result is safe to collect because the commit metadata already lists these folders.
    """
    if not folders:
        return {}
    folders_df = create_local_df(
        batch_folders_df.sparkSession, [(name,) for name in folders], f"{FOLDER} string"
    )
    batch_numbers_df = (
        batch_folders_df.join(folders_df, FOLDER, "left_semi")
        .groupBy(FOLDER)
        .agg(collect_list(BATCH))
    )
    return dict(collect_bounded(batch_numbers_df, len(folders), "folders"))


def _batch_totals(counts_df: DataFrame) -> Mapping[int, Row]:
    """Sum the ``count_writes`` metrics per batch, reporting valid writes as ``accepted``."""
    metric_columns = {
        "accepted": "writes",
        "keys": "keys",
        "found": "found",
        "replaced": "replaced",
    }
    sum_exprs = (
        expr(f"sum(if({FOLDER} = '{REJECTED_PARTITION}', 0, {column})) as {alias}")
        for alias, column in metric_columns.items()
    )
    totals_df = counts_df.groupBy(BATCH).agg(struct(F.sum("writes"), *sum_exprs))
    return dict(collect_bounded(totals_df, _BATCHES_PER_JOB, "batches"))


def _next_commit(
    previous_commit: Commit,
    batch: _Batch,
    totals: Row,
    replaced_folders: Collection[str],
    new_segment: Segment | None,
) -> Commit:
    segments = [
        segment.without(replaced_folders) for segment in previous_commit.segments
    ]
    report = _build_commit_report(batch, totals, previous_commit.properties["rows"])
    return previous_commit.successor(
        batch.kind,
        BatchId(_WRITER_ID, batch.number),
        segments=[*segments, new_segment] if new_segment else segments,
        properties=previous_commit.properties | {"rows": report["rows_after"]},
        report=report,
    )


def _build_commit_report(
    batch: _Batch, totals: Row, rows_before: int
) -> dict[str, int | str]:
    """Compute the ``HISTORY_FIELDS`` metrics for a commit."""
    num_writes, num_accepted, num_keys, num_matched, num_replaced = totals
    change_counts = dict.fromkeys(("inserted", "updated", "deleted", "not_found"), 0)
    if batch.kind == APPEND:
        change_counts |= {"inserted": num_accepted}
    elif batch.kind == DELETE:
        change_counts |= {"deleted": num_matched, "not_found": num_keys - num_matched}
    else:
        change_counts |= {"updated": num_matched, "inserted": num_keys - num_matched}
    return {
        "batch_no": batch.number,
        "write_kind": batch.kind,
        "writes": num_writes,
        "rejected": num_writes - num_accepted,
        **change_counts,
        "rows_after": rows_before
        - num_replaced
        + change_counts["inserted"]
        + change_counts["updated"],
    }
