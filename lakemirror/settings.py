"""CLI configuration: the source, storage locations and tables to sync."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from lakemirror.model import DEFAULT_ZONE, DeleteMode, KeyMode, TableName
from lakemirror.sources.export import SourceExport
from lakemirror.sources.jdbc import SourceDatabase
from lakemirror.streaming.runner import StreamRunner


@dataclass(frozen=True)
class SourceSettings:
    """Source configuration: either a JDBC ``url`` with ``options``, or an ``export`` directory.

    The password is never stored in the settings file. It is read from the environment variable
    named by ``password_variable``.
    """

    url: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    password_variable: str | None = None
    connections: int = 16
    export: str | None = None

    def __post_init__(self) -> None:
        if (self.url is None) == (self.export is None):
            raise ValueError("the source needs either a url or an export")

    def open(self, spark: SparkSession) -> SourceDatabase | SourceExport:
        if self.export is not None:
            return SourceExport(spark, self.export)
        credentials = (
            {"password": os.environ[self.password_variable]}
            if self.password_variable
            else {}
        )
        return SourceDatabase(
            spark, self.url, {**self.options, **credentials}, self.connections
        )


@dataclass(frozen=True)
class Settings:
    """Sync settings for one source server. Paths may be on any file system accessible to Spark."""

    source: SourceSettings
    change_log: str
    warehouse: str
    checkpoints: str
    tables: Sequence[TableName] = ()
    databases: Sequence[str] | None = None
    deletes: DeleteMode = DeleteMode.IGNORE
    keys: KeyMode = KeyMode.TEXT
    time_zone: str = DEFAULT_ZONE
    publish_in: str | None = None
    interval_seconds: float = 180
    slow_after_seconds: float = 180

    @classmethod
    def load(cls, path: Path) -> Settings:
        """Load settings from a TOML file. Unknown or missing required fields raise ``ValueError``."""
        config = tomllib.loads(path.read_text(encoding="utf-8"))
        try:
            return cls(
                source=SourceSettings(**config.pop("source", {})),
                tables=sorted(
                    {TableName.parse(name) for name in config.pop("tables", ())}
                ),
                deletes=DeleteMode(config.pop("deletes", DeleteMode.IGNORE)),
                keys=KeyMode(config.pop("keys", KeyMode.TEXT)),
                **config,
            )
        except (TypeError, ValueError) as error:
            raise ValueError(f"{path}: {error}") from error

    def stream_run(self, job_name: str, once: bool) -> StreamRunner:
        """Return a runner for ``job_name`` that runs indefinitely, or ``once`` over available data."""
        trigger_interval = None if once else timedelta(seconds=self.interval_seconds)
        return StreamRunner(f"{self.checkpoints}/{job_name}", trigger_interval)
