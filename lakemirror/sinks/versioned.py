"""A versioned Parquet table with atomic commits.

Spark writes each commit's rows to a new folder under ``data/``, called a *segment*. The commit,
which lists the segments of its version, is written last, so a failed writer only leaves an orphan
folder that readers ignore. Files are never modified or deleted, so every version stays readable.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakemirror.frames import to_struct_type, create_local_df
from lakemirror.functions.sql_text import identifier, is_in_sql
from lakemirror.model import TABLE_NO, BatchId
from lakemirror.operators.key_filter import MAYBE, SURELY_NOT, filter_by_keys
from lakemirror.sinks.commits import Commit, CommitLog, Segment
from lakemirror.sinks.files import HadoopFileSystem

_PARTITION_COLUMN = "__part"
# A write compacts a partition's newest segments once there are this many of similar size.
_COMPACTION_THRESHOLD = 3
# Compaction budget per write. Remaining partitions are deferred so that no batch stalls.
_ABSORBED_BYTES = 16 * 2**30


class MergeOnReadSpec(NamedTuple):
    """Merge-on-read settings: ``fold`` merges all rows that share a ``key`` into one.

    Updates are written as appended rows, so the cost of a commit scales with the batch size
    rather than the table size.
    """

    key: Sequence[str]
    fold: Callable[[DataFrame, Commit], DataFrame]


class FileLayers(NamedTuple):
    """A version's files: partitions that need no merge, and the bases and deltas of the rest."""

    settled: list[Segment]
    bases: list[Segment]
    changes: list[Segment]


class VersionedTable:
    """A versioned table stored at ``location``.

    ``partition_by`` is a SQL expression that determines each row's partition folder. Pass a
    callable if the expression depends on the options the table was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | Callable[[], str] | None = None,
        folding: MergeOnReadSpec | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._partition_by = partition_by
        self._folding = folding
        self._sort_by = sort_by
        self._files = HadoopFileSystem(spark, location)
        self.log = CommitLog(self._files, f"{self.location}/commits")

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version``, by default the latest."""
        return self.log.head() if version is None else self.log.get(version)

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version, by default the latest, optionally pruned to ``partitions``."""
        return self.scan(self.commit(version), partitions)

    def scan(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but for a commit that may be unpublished.

        Partitions without deltas are scanned directly. In the others, only the changed rows are
        shuffled and merged.
        """
        layers = self.layers(commit, partitions)
        if not layers.changes:
            return self.load(commit, layers.settled)
        compacted_df, base_df, delta_df = (
            self.load(commit, segments) for segments in layers
        )
        changed_df = filter_by_keys(base_df, delta_df, self._folding.key, MAYBE)
        unchanged_df = filter_by_keys(base_df, delta_df, self._folding.key, SURELY_NOT)
        merged_df = self._folding.fold(changed_df.union(delta_df), commit)
        return compacted_df.union(unchanged_df).unionByName(merged_df)

    def layers(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> FileLayers:
        """Group a commit's segments into read layers, optionally pruned to ``partitions``."""
        layers = FileLayers([], [], [])
        segments_by_partition = commit.holders()
        for segment in commit.segments:
            compacted, base, delta = [], [], []
            for name in (
                segment if partitions is None else segment.only(partitions)
            ).partitions:
                if self._folding is None or len(segments_by_partition[name]) == 1:
                    compacted.append(name)
                else:
                    (
                        base if segment is segments_by_partition[name][0] else delta
                    ).append(name)
            for layer, names in zip(layers, (compacted, base, delta), strict=True):
                layer.extend([segment.only(names)] if names else [])
        return layers

    def load(self, commit: Commit, segments: Iterable[Segment]) -> DataFrame:
        """Read ``segments`` without merging, so a key may have several rows."""
        schema = StructType.fromJson(commit.schema)
        paths = [path for segment in segments for path in self._paths(segment)]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def load_sql(self, columns: str, segments: Iterable[Segment]) -> str:
        """Build the SQL equivalent of :meth:`load` for ``columns`` of a partitioned table."""
        return " union all ".join(
            f"select {columns}"
            f" from parquet.{identifier(self._files.absolute(self._path(segment.folder)))}"
            f" where {is_in_sql(f'string({_PARTITION_COLUMN})', segment.partitions)}"
            for segment in segments
        )

    def reports(self, fields: str) -> DataFrame:
        """Return ``version``, ``operation`` and report ``fields`` of each commit since creation."""
        reader = self.spark.read.schema(
            f"version int, operation string, report struct<{fields}>"
        )
        commits_df = reader.json(self.log.folder).where(
            f"version >= {self.commit().created_in}"
        )
        return commits_df.select("version", "operation", "report.*")

    def create(
        self,
        schema: str | StructType,
        properties: dict[str, Any] | None = None,
        drop: bool = False,
    ) -> Commit:
        """Create the table if it does not exist. With ``drop``, recreate it as an empty table."""
        head = self.log.head() if self.log.exists() else None
        if head and not drop:
            return head
        version = head.version + 1 if head else 1
        fields = to_struct_type(schema).jsonValue()
        commit = Commit(
            version, "create", fields, properties=properties or {}, created_in=version
        )
        return self.log.publish(commit)

    def adopt(self, path: str, schema: str | StructType) -> Commit:
        """Register existing Parquet files in place as version 1, unless the table exists."""
        if self.log.exists():
            return self.log.head()
        fs = HadoopFileSystem(self.spark, path)
        segment = Segment(fs.absolute(path), fs.size(path))
        return self.log.publish(
            Commit(1, "adopt", to_struct_type(schema).jsonValue(), [segment])
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> Commit:
        """Append ``df`` in a single commit, unless the batch has already been committed."""
        head = self._head_or_empty(df.schema)
        if head.includes(batch_id):
            return head
        return self.log.publish(self.add(head.successor("append", batch_id), df))

    def overwrite(
        self,
        df: DataFrame,
        *,
        keep_other_partitions: bool = False,
        report: dict[str, Any] | None = None,
        rebalance: bool = False,
    ) -> Commit:
        """Overwrite the whole table, or only the partitions present in ``df``."""
        head = self._head_or_empty(df.schema)
        new = self.write(df, rebalance=rebalance)
        retained = [
            old.without(new.partitions)
            for old in head.segments
            if keep_other_partitions
        ]
        changes = {"schema": df.schema.jsonValue(), "segments": [*retained, new]}
        return self.log.publish(
            head.successor("overwrite", report=report or {}, **changes)
        )

    def add(self, commit: Commit, df: DataFrame) -> Commit:
        """Write ``df`` (at most one row per key) and return the updated, unpublished ``commit``.

        The same write compacts accumulated segments. This keeps both write and read amplification
        logarithmic, without pausing for a separate compaction job.
        """
        to_compact = self._due(commit)
        existing_dfs = [self.load(commit, to_compact)] if to_compact else []
        return _replace_segments(
            commit, to_compact, self.write(self._together(commit, df, existing_dfs))
        )

    @staticmethod
    def add_to_each(
        tables: Mapping[int, VersionedTable],
        commits: Mapping[int, Commit],
        df: DataFrame,
    ) -> dict[int, Commit]:
        """Like :meth:`add`, but write to multiple tables with the same layout in one Spark job.

        ``TABLE_NO`` identifies each row's table. The merge function must not combine rows from
        different tables.
        """
        first_no = min(commits)
        to_compact = {
            table_no: tables[table_no]._due(commit)
            for table_no, commit in commits.items()
        }
        existing_dfs = [
            tables[table_no]
            .load(commit, to_compact[table_no])
            .withColumn(TABLE_NO, lit(table_no))
            for table_no, commit in commits.items()
            if to_compact[table_no]
        ]
        staging_table = tables[first_no]
        new_commits = dict(commits)
        segments = staging_table.write_numbered(
            staging_table._together(commits[first_no], df, existing_dfs), TABLE_NO
        )
        for table_no, segment in segments.items():
            folder = segment.folder if table_no == first_no else _new_segment_folder()
            if table_no != first_no:
                staging_table._files.move(
                    staging_table._path(segment.folder), tables[table_no]._path(folder)
                )
            new_segment = segment._replace(folder=folder)
            new_commits[table_no] = _replace_segments(
                commits[table_no], to_compact[table_no], new_segment
            )
        return new_commits

    def write(self, df: DataFrame, rebalance: bool = False) -> Segment:
        """Write an uncommitted segment. ``rebalance`` adds a shuffle to even out file sizes."""
        return self._segment(self._write(df, [], rebalance))

    def write_numbered(
        self, df: DataFrame, column: str, rebalance: bool = False
    ) -> dict[int, Segment]:
        """Write a segment for each distinct integer in ``column``, all in one Spark job."""
        folder = self._write(df, [column], rebalance)
        return {
            int(value): self._segment(f"{folder}/{column}={value}")
            for value in self._folder_values(folder, column)
        }

    def compact(self) -> Commit:
        """Compact all segments into one, so that reads need no merge."""
        head = self.log.head()
        return self.log.publish(
            head.successor("compact", segments=[self.write(self.scan(head))])
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the data folders that the latest ``keep_versions`` versions do not reference.

        They can be deleted while no writer is active.
        """
        recent = islice(self.log.newest_first(), max(keep_versions, 1))
        referenced = {
            segment.folder.split("/")[1]
            for commit in recent
            for segment in commit.segments
        }
        data_path = f"{self.location}/data"
        names = self._files.names(data_path) if self._files.exists(data_path) else []
        return sorted(f"{data_path}/{name}" for name in names if name not in referenced)

    def _due(self, commit: Commit) -> list[Segment]:
        """Select the segments to compact in the next write.

        Partitions with the most candidates come first. The first eligible partition is always
        selected, even if it exceeds the compaction budget.
        """
        candidates = {
            name: self._pile(segments) for name, segments in commit.holders().items()
        }
        selected, total_bytes = defaultdict(list), 0
        for name in sorted(candidates, key=lambda name: -len(candidates[name])):
            if (
                len(candidates[name]) < _COMPACTION_THRESHOLD
                or total_bytes >= _ABSORBED_BYTES
            ):
                break
            total_bytes += sum(map(_avg_partition_size, candidates[name]))
            for segment in candidates[name]:
                selected[segment.folder].append(name)
        return [
            seg.only(selected[seg.folder])
            for seg in commit.segments
            if seg.folder in selected
        ]

    def _pile(self, segments: Sequence[Segment]) -> list[Segment]:
        """Return a partition's candidates for size-tiered compaction, newest first.

        Stops at a segment more than twice the size of all newer ones combined. Without
        merge-on-read, compaction only reduces small files, so large segments are left as they are.
        """
        candidates, total_bytes = [], 0
        for segment in reversed(segments):
            size = _avg_partition_size(segment)
            if (
                candidates
                and size > 2 * total_bytes
                or self._folding is None
                and size > _ABSORBED_BYTES
            ):
                break
            candidates.append(segment)
            total_bytes += size
        return candidates

    def _together(
        self, commit: Commit, df: DataFrame, existing_dfs: list[DataFrame]
    ) -> DataFrame:
        union_df = reduce(DataFrame.unionByName, existing_dfs, df)
        return (
            self._folding.fold(union_df, commit)
            if existing_dfs and self._folding
            else union_df
        )

    def _write(
        self, df: DataFrame, outer_columns: Sequence[str], rebalance: bool
    ) -> str:
        folder = _new_segment_folder()
        partition_columns = list(outer_columns)
        if self._partition_by:
            partition = (
                self._partition_by()
                if callable(self._partition_by)
                else self._partition_by
            )
            df = df.selectExpr("*", f"{partition} as {_PARTITION_COLUMN}")
            partition_columns.append(_PARTITION_COLUMN)
        if rebalance:
            df = df.hint("rebalance", *partition_columns)
        if partition_columns or self._sort_by:
            df = df.sortWithinPartitions(
                *partition_columns, *map(identifier, self._sort_by)
            )
        df.write.partitionBy(partition_columns).parquet(self._path(folder))
        return folder

    def _segment(self, folder: str) -> Segment:
        segment = Segment(folder, self._files.size(self._path(folder)))
        if self._partition_by:
            return segment._replace(
                partitions=self._folder_values(folder, _PARTITION_COLUMN)
            )
        return segment

    def _folder_values(self, folder: str, column: str) -> list[str]:
        entries = (
            name.partition("=") for name in self._files.names(self._path(folder))
        )
        return sorted(value for name, _, value in entries if name == column)

    def _head_or_empty(self, schema: StructType) -> Commit:
        return (
            self.log.head() if self.log.exists() else Commit(0, "", schema.jsonValue())
        )

    def _paths(self, segment: Segment) -> list[str]:
        path = self._path(segment.folder)
        if segment.is_complete:
            return [path]
        return [f"{path}/{_PARTITION_COLUMN}={name}" for name in segment.partitions]

    def _path(self, folder: str) -> str:
        """Resolve a folder. Managed folders are relative to the table; external ones are absolute."""
        return f"{self.location}/{folder}" if folder.startswith("data/") else folder


def _new_segment_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _avg_partition_size(segment: Segment) -> int:
    return segment.size // len(segment.partitions)


def _replace_segments(
    commit: Commit, compacted: Iterable[Segment], new_segment: Segment
) -> Commit:
    removed = {segment.folder: segment.partitions for segment in compacted}
    retained = [
        segment.without(removed.get(segment.folder, ())) for segment in commit.segments
    ]
    return replace(commit, segments=[*retained, new_segment])
