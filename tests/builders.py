"""Builders for small synthetic change logs and catalogs used in tests."""

import json
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import to_struct_type, create_local_df
from lakemirror.sources.catalog import catalog_columns
from lakemirror.sources.change_log import MESSAGE_SCHEMA, stream_messages

START_TIME = datetime(2024, 3, 1)

_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "msg_key": pa.string(),
        "payload": pa.string(),
    }
)


@dataclass(frozen=True)
class Event:
    """A CDC row event, or a schema change event when ``history`` is set."""

    op: str | None
    pos: int
    after: dict[str, Any] | None = None
    before: dict[str, Any] | None = None
    table: str = "shop.item"
    file_no: int = 1
    commit_ms: int = 0
    history: str | None = None
    msg_key: str | None = None
    received_at: datetime | None = None

    @property
    def position(self) -> tuple[int, int]:
        return self.file_no, self.pos

    @property
    def payload(self) -> str:
        db, _, table_name = self.table.partition(".")
        source = {
            "connector": "mysql",
            "name": "feed",
            "server_id": 1,
            "db": db,
            "table": table_name or None,
            "file": f"binlog.{self.file_no:06d}" if self.file_no else "",
            "pos": self.pos,
            "row": 0,
            "ts_ms": self.commit_ms,
        }
        if self.history is not None:
            return json.dumps({"source": source, "historyRecord": self.history})
        row_images = {"before": self.before, "after": self.after}
        return json.dumps(
            row_images | {"source": source, "op": self.op, "ts_ms": self.commit_ms + 1}
        )


def read(after: dict[str, Any], **fields: Any) -> Event:
    return Event("r", 0, after, file_no=0, **fields)


def create(pos: int, after: dict[str, Any] | None, **fields: Any) -> Event:
    return Event("c", pos, after, **fields)


def update(pos: int, after: dict[str, Any] | None, **fields: Any) -> Event:
    return Event("u", pos, after, **fields)


def delete(pos: int, before: dict[str, Any], **fields: Any) -> Event:
    return Event("d", pos, before=before, **fields)


def make_schema_event(
    pos: int, ddl: str, column_definitions: str = "", **fields: Any
) -> Event:
    """Build a schema change event.

    ``column_definitions`` lists the table's columns after the DDL; the first is the primary key.
    """
    columns = [
        {"name": name, "typeName": type_name, "position": ordinal}
        for ordinal, (name, type_name) in enumerate(
            _parse_column_definitions(column_definitions), start=1
        )
    ]
    primary_key = [column["name"] for column in columns[:1]]
    changes = (
        [{"table": {"primaryKeyColumnNames": primary_key, "columns": columns}}]
        if columns
        else []
    )
    return Event(
        None, pos, history=json.dumps({"ddl": ddl, "tableChanges": changes}), **fields
    )


def make_message_df(
    spark: SparkSession, events: Iterable[Event | str | None]
) -> DataFrame:
    """Build messages from events or raw payloads, with IDs from 1 and arrivals one second apart."""
    return spark.createDataFrame(
        _make_message_table(events, 1), to_struct_type(MESSAGE_SCHEMA)
    )


class LandingZone:
    """A landing directory that receives one Parquet file of messages per :meth:`add` call."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir(parents=True)
        self.folder = str(folder)
        self._spark = spark
        self._next_id = 1

    def add(self, *events: Event | str | None) -> None:
        path = f"{self.folder}/{self._next_id:06d}.parquet"
        pq.write_table(_make_message_table(events, self._next_id), path)
        # The file stream source orders files by modification time, so it must increase even for
        # files written within the same millisecond.
        os.utime(path, (START_TIME.timestamp() + self._next_id,) * 2)
        self._next_id += len(events)

    def stream(self) -> DataFrame:
        """Stream the messages with one micro-batch per file."""
        return stream_messages(self._spark, self.folder, files_per_batch=1)


def make_raw_catalog(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Build ``information_schema.columns`` rows from definitions such as ``*id int, note text``.

    A ``*`` prefix marks a primary key column.
    """
    rows = [
        (
            *table.split("."),
            name.removeprefix("*"),
            ordinal,
            re.match(r"\w+", column_type)[0],
            column_type,
            "PRI" if name.startswith("*") else "",
            f"About {name.removeprefix('*')}",
        )
        for table, columns in tables.items()
        for ordinal, (name, column_type) in enumerate(
            _parse_column_definitions(columns), start=1
        )
    ]
    schema = (
        "table_schema string, table_name string, column_name string, ordinal_position int,"
        " data_type string, column_type string, column_key string, column_comment string"
    )
    return create_local_df(spark, rows, schema)


def make_column_catalog(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Build a catalog with :func:`make_raw_catalog` and convert it to the operators' input format."""
    return catalog_columns(make_raw_catalog(spark, tables))


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting ``expressions`` first if given."""
    return in_order((df.selectExpr(*expressions) if expressions else df).collect())


def in_order(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(
    spark: SparkSession,
    values: Iterable[Any],
    expression: str | Column,
    data_type: str = "string",
) -> dict[Any, Any]:
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    result_col = expr(expression) if isinstance(expression, str) else expression
    # Force a shuffle so the expression is evaluated in tasks rather than by the optimizer.
    return dict(df.repartition(1).select("value", result_col).collect())


def _parse_column_definitions(columns: str) -> list[list[str]]:
    return [
        definition.split(maxsplit=1) for definition in columns.split(", ") if definition
    ]


def _make_message_table(
    events: Iterable[Event | str | None], first_id: int
) -> pa.Table:
    messages = []
    for msg_id, event in enumerate(events, start=first_id):
        message = {
            "msg_id": msg_id,
            "received_at": START_TIME + timedelta(seconds=msg_id),
        }
        if isinstance(event, Event):
            message["received_at"] = event.received_at or message["received_at"]
            messages.append(
                message | {"msg_key": event.msg_key, "payload": event.payload}
            )
        else:
            messages.append(message | {"payload": event})
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)
