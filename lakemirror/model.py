"""Value types shared between jobs: table names, log positions and target schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum
from typing import Any, NamedTuple
from zoneinfo import ZoneInfo

UPDATE_TIME_COLUMN = "data_update_time"
TARGET_DATABASE = "test"
HASH_PARTITIONS = 16
DEFAULT_ZONE = "UTC"
# Holds each row's target number in DataFrames that combine several targets.
TABLE_NO = "__table"
# MySQL's limit on the number of columns per table.
MAX_COLUMNS = 4096


class StartMode(StrEnum):
    """Whether a run applies snapshot reads as well as changes."""

    INITIAL = "initial"
    INCREMENTAL = "incremental"


class DeleteMode(StrEnum):
    """How source deletes are handled in the target."""

    IGNORE = "ignore"
    APPLY = "apply"
    FLAG = "flag"


class KeyMode(StrEnum):
    """How keys are compared to decide whether two changes affect the same row.

    ``TEXT`` compares row keys as serialised in the log, as all log reports do. ``VALUE`` compares
    the key columns' values: ``7`` equals ``007``, and one value cannot be mistaken for two.
    """

    TEXT = "text"
    VALUE = "value"


class TableName(NamedTuple):
    """A source table identifier, with lowercase database and table names."""

    db: str
    tbl: str

    @classmethod
    def parse(cls, text: str) -> TableName:
        db, _, tbl = text.lower().partition(".")
        if not db or not tbl:
            raise ValueError(f"expected database.table, got {text!r}")
        return cls(db, tbl)

    @property
    def route(self) -> str:
        """The target name. Use it only as a label, since ``a_b.c`` and ``a.b_c`` collide."""
        return f"{self.db}_{self.tbl}"

    def __str__(self) -> str:
        return f"{self.db}.{self.tbl}"


class Position(NamedTuple):
    """A position in the source's binlog."""

    file_no: int
    pos: int
    row_no: int

    @classmethod
    def parse(cls, text: str) -> Position:
        """Parse a position in the format ``file_no:pos:row_no``."""
        file_no, pos, row_no = map(int, text.split(":"))
        return cls(file_no, pos, row_no)


# All snapshot reads have this position, which sorts before any change.
LOG_START = Position(0, 0, 0)


class BatchId(NamedTuple):
    """Identifies a writer's batch. Tables record it to make replays idempotent."""

    writer: str
    number: int


class TargetColumn(NamedTuple):
    """A target column. ``added_at`` is the log position of the DDL clause that added it.

    ``is_retyped`` marks a column that was given a wider type than the source's.
    """

    name: str
    type: str
    is_key: bool = False
    comment: str = ""
    added_at: tuple[int, ...] = ()
    is_retyped: bool = False


@dataclass(frozen=True)
class TargetSchema:
    """The columns a target was created with, and those that the source has added since."""

    table: TableName
    created: tuple[TargetColumn, ...]
    added: tuple[TargetColumn, ...] = ()

    @classmethod
    def declare(
        cls, table: TableName, key: Sequence[str], types: Mapping[str, str]
    ) -> TargetSchema:
        """Build a schema from explicit column names and target types instead of a catalog."""
        if missing := [name for name in key if name not in types]:
            raise ValueError(f"key columns {missing} are not columns of {table}")
        return cls(
            table, tuple(TargetColumn(name, types[name], name in key) for name in types)
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TargetSchema:
        def parse_columns(entries: Iterable[Sequence[Any]]) -> tuple[TargetColumn, ...]:
            return tuple(
                TargetColumn(*fields, tuple(pos), flag)
                for *fields, pos, flag in entries
            )

        table = TableName(*data["table"])
        return cls(table, parse_columns(data["created"]), parse_columns(data["added"]))

    @property
    def key(self) -> list[TargetColumn]:
        return [column for column in self.created if column.is_key]

    @property
    def key_names(self) -> list[str]:
        return [column.name for column in self.key]

    @property
    def base(self) -> list[TargetColumn]:
        """The initial columns, excluding any whose name collides with ``UPDATE_TIME_COLUMN``."""
        return [column for column in self.created if column.name != UPDATE_TIME_COLUMN]

    @property
    def columns(self) -> list[TargetColumn]:
        """All columns in output order."""
        return [*self.base, TargetColumn(UPDATE_TIME_COLUMN, "string"), *self.added]

    def widened(self, additions: Iterable[TargetColumn]) -> TargetSchema:
        """Return a copy with added columns. For duplicate names, the earliest in the log wins."""
        reserved_names = {UPDATE_TIME_COLUMN, *(column.name for column in self.created)}
        added: dict[str, TargetColumn] = {}
        for column in sorted(
            [*self.added, *additions], key=lambda column: column.added_at
        ):
            if column.name not in reserved_names:
                added.setdefault(column.name, column)
        type_overrides = {
            column.name: column.type for column in self.added if column.is_retyped
        }
        return replace(self, added=tuple(added.values())).retyped(type_overrides)

    def retyped(self, types: Mapping[str, str]) -> TargetSchema:
        """Return a copy with the given column ``types``, which DDL in the log cannot override."""

        def override_types(columns: Iterable[TargetColumn]) -> tuple[TargetColumn, ...]:
            return tuple(
                (
                    col._replace(type=types[col.name], is_retyped=True)
                    if col.name in types
                    else col
                )
                for col in columns
            )

        return replace(
            self, created=override_types(self.created), added=override_types(self.added)
        )


def format_update_time(
    timestamp: datetime | None = None, zone: str = DEFAULT_ZONE
) -> str:
    """Format ``timestamp`` (default: now) for the update time column. Naive values are UTC."""
    timestamp = timestamp or datetime.now(UTC)
    local_time = timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(
        ZoneInfo(zone)
    )
    return local_time.strftime("%Y-%m-%d %H:%M:%S")
