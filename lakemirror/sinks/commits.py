"""Commit log of numbered JSON files that list the Parquet directories in each table version."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from lakemirror.model import BatchId
from lakemirror.sinks.files import HadoopFileSystem

# Name of the single partition of an unpartitioned table.
UNPARTITIONED = ""


class Segment(NamedTuple):
    """A directory written by one Spark job, along with its active partitions.

    ``size`` is the directory size in bytes, prorated to the active partitions. ``is_complete`` is
    true if all of its partitions are still active.
    """

    folder: str
    size: int
    partitions: Sequence[str] = (UNPARTITIONED,)
    is_complete: bool = True

    def only(self, partitions: Collection[str]) -> Segment:
        retained = sorted(set(self.partitions).intersection(partitions))
        if len(retained) == len(self.partitions):
            return self
        return Segment(
            self.folder,
            self.size * len(retained) // len(self.partitions),
            retained,
            False,
        )

    def without(self, partitions: Collection[str]) -> Segment:
        return self.only(set(self.partitions).difference(partitions))


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``progress`` maps each writer to its last committed batch, and ``created_in`` is the version at
    which the table was last created or reset. ``report`` applies only to this commit, while the
    other fields carry over to the next.
    """

    version: int
    operation: str
    schema: dict[str, Any]
    segments: Sequence[Segment] = ()
    properties: dict[str, Any] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    report: dict[str, Any] = field(default_factory=dict)
    created_in: int = 1

    @classmethod
    def from_json(cls, json_str: str) -> Commit:
        fields = json.loads(json_str)
        return cls(
            **{**fields, "segments": [Segment(*entry) for entry in fields["segments"]]}
        )

    def to_json(self) -> str:
        active_segments = [segment for segment in self.segments if segment.partitions]
        return json.dumps(asdict(replace(self, segments=active_segments)))

    def holders(self) -> dict[str, list[Segment]]:
        """Map each partition to the segments that contain it, oldest first."""
        segments_by_partition = defaultdict(list)
        for segment in self.segments:
            for partition in segment.partitions:
                segments_by_partition[partition].append(segment)
        return dict(segments_by_partition)

    def includes(self, batch_id: BatchId | None) -> bool:
        """Return whether ``batch_id`` was committed in this version or an earlier one."""
        last_batch_no = self.progress.get(batch_id.writer) if batch_id else None
        return last_batch_no is not None and batch_id.number <= last_batch_no

    def successor(
        self, operation: str, batch_id: BatchId | None = None, **changes: Any
    ) -> Commit:
        """Build the next commit without publishing it."""
        progress = (
            {**self.progress, batch_id.writer: batch_id.number}
            if batch_id
            else self.progress
        )
        defaults = {"version": self.version + 1, "progress": progress, "report": {}}
        return replace(self, operation=operation, **{**defaults, **changes})


class CommitLog:
    """The commit log stored in ``folder``, with consecutive versions starting at 1."""

    def __init__(self, fs: HadoopFileSystem, folder: str) -> None:
        self.folder = folder
        self._files = fs
        self._last_seen: Commit | None = None

    def exists(self) -> bool:
        return self._last_seen is not None or self._files.exists(self._path(1))

    def head(self) -> Commit:
        """Return the latest published commit, using exponential search to avoid a directory listing."""
        version = self._last_seen.version if self._last_seen else 0
        step = 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = self.get(max(version, 1))
        return self._last_seen

    def get(self, version: int) -> Commit:
        if self._last_seen and self._last_seen.version == version:
            return self._last_seen
        if not self._files.exists(self._path(version)):
            raise FileNotFoundError(f"no commit {version} in {self.folder}")
        return Commit.from_json(self._files.read_text(self._path(version)))

    def newest_first(self) -> Iterator[Commit]:
        return map(self.get, range(self.head().version, 0, -1))

    def publish(self, commit: Commit) -> Commit:
        """Make ``commit`` visible to readers. Fails if another writer already published that version."""
        json_str = commit.to_json()
        self._files.create_text(self._path(commit.version), json_str)
        self._last_seen = Commit.from_json(json_str)
        return self._last_seen

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
