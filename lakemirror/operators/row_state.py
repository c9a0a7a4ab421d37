"""Merge any number of change events into one stored row per key.

Alongside its values, a stored row tracks the log position of the last write to each column and
of the row's last delete. Merging is last-write-wins per column. Because this is a plain
aggregation, changes to a hot key are partially aggregated before the shuffle, and the result is
independent of arrival order, duplicates and batching.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from lakemirror.frames import SelectStep, apply_steps
from lakemirror.functions.conversion import (
    TIME_COLUMN_KEYWORD,
    WIDE_INTEGER,
    convert_column_sql,
    datetime_to_millis_sql,
)
from lakemirror.functions.sql_text import identifier, literal
from lakemirror.model import (
    DEFAULT_ZONE,
    UPDATE_TIME_COLUMN,
    TABLE_NO,
    DeleteMode,
    KeyMode,
    TargetColumn,
    TargetSchema,
)
from lakemirror.operators.events import CREATE, DELETE, LOG_ORDER, LOG_ORDER_TYPE, READ
from lakemirror.operators.keys import KEY_SEPARATOR
from lakemirror.operators.snapshots import target_columns

KEY, STATE = "__key", "__sync"
# Columns added to targets that use soft deletes.
IS_DELETED = "is_deleted"
DELETED_MS = "deleted_ms"

# Fields of the STATE struct. Each ``at`` is a log position.
_STATE_FIELD_TYPES = {
    # The row's last write and its last delete.
    "written": f"struct<at:{LOG_ORDER_TYPE},op:string>",
    "deleted": f"struct<at:{LOG_ORDER_TYPE},commit_ms:bigint>",
    # The number of messages that wrote the row, and whether any was a create or a snapshot read.
    "upserts": "bigint",
    "created": "boolean",
    "snapshot_read": "boolean",
    # The commit version that set the row's update time.
    "stamp_version": "int",
    # Each column's last write position. Null means the row's last write, so full images are free.
    "set_at": f"array<{LOG_ORDER_TYPE}>",
    # Raw string values of the added columns.
    "texts": "array<string>",
}
_STATE_TYPE = f"struct<{','.join(f'{name}:{dtype}' for name, dtype in _STATE_FIELD_TYPES.items())}>"
# The aggregate function that merges each row-level state field.
_ROW_STATE_AGGREGATES = {
    "written": "max",
    "deleted": "max",
    "upserts": "sum",
    "created": "bool_or",
    "snapshot_read": "bool_or",
}
# Sentinel positions that sort before all log events: for snapshot loads and never-set columns.
SNAPSHOT_PLACE = (-1, 0, 0, 0)
_UNSET_PLACE = (-2, 0, 0, 0)


@dataclass(frozen=True)
class RowLayout:
    """Defines how a target table's rows are merged and stored.

    With ``whole_images``, a write replaces the entire row, so missing columns become null.
    ``extras`` lists the added columns in DDL arrival order. Their raw strings are kept because
    late-arriving DDL may still change their type. Timestamp strings use the time zone ``zone``.

    Rows from multiple targets with this layout can be merged together if they have a ``TABLE_NO``.
    """

    schema: TargetSchema
    deletes: DeleteMode = DeleteMode.IGNORE
    whole_images: bool = False
    keys: KeyMode = KeyMode.TEXT
    zone: str = DEFAULT_ZONE
    extras: Sequence[str] = ()

    @property
    def signature(self) -> Hashable:
        """A grouping key for targets that can share a merge plan."""
        columns = tuple(column[:3] for column in self.schema.columns)
        options = (self.deletes, self.whole_images, self.keys, self.zone)
        return columns, tuple(self.schema.key_names), options, tuple(self.extras)

    @property
    def image_key_sql(self) -> str:
        """SQL that derives the stored key from an event's ``image``."""
        return self.key_sql(
            [f"image[{literal(name)}]" for name in self.schema.key_names]
        )

    @property
    def row_key_sql(self) -> str:
        """SQL that converts a stored key to the row key used by its events."""
        return (
            KEY
            if self.keys == KeyMode.TEXT
            else rf"regexp_replace({KEY}, r'(?s)\\(.)', '$1')"
        )

    @property
    def core_columns(self) -> list[str]:
        """The stored columns present in every file, regardless of schema evolution."""
        return [
            *(identifier(column.name) for column in self.schema.base),
            UPDATE_TIME_COLUMN,
            KEY,
            STATE,
        ]

    @property
    def stored_ddl(self) -> str:
        """The DDL schema of a stored row: the target columns, then the key and merge state."""
        column_defs = (
            f"{identifier(column.name)} {column.type} comment {literal(column.comment)}"
            for column in self.schema.columns
        )
        return ", ".join([*column_defs, f"{KEY} string", f"{STATE} {_STATE_TYPE}"])

    def widened(self, additions: Iterable[TargetColumn]) -> RowLayout:
        """Return a copy of this layout with the given columns added."""
        schema = self.schema.widened(additions)
        extras = dict.fromkeys(
            [*self.extras, *(column.name for column in schema.added)]
        )
        return replace(self, schema=schema, extras=list(extras))

    def from_events(
        self,
        events: DataFrame,
        stamp: str = "",
        version: str = "0",
        parked: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Merge events into one stored row per key, converting only each column's latest value.

        ``version`` is a SQL expression for the commit version. ``parked`` holds buffered values
        from earlier events for newly added columns, each with its key, ``at``, ``op`` and ``image``.
        """
        is_write = f"op != '{DELETE}'"
        aggregates = [
            f"max(if({is_write}, struct(at, op), null)) as written",
            f"max(if({is_write}, null, struct(at, commit_ms))) as deleted",
            f"count_if({is_write} and is_new) as upserts",
            f"bool_or(op = '{CREATE}') as created",
            f"bool_or(op = '{READ}') as snapshot_read",
            f"max({version}) as version",
        ]
        for index, name in enumerate(self._tracked_names):
            cell = f"struct(at, image[{literal(name)}] as value)"
            if name not in self.schema.key_names:
                cell = f"if({is_write} and map_contains_key(image, {literal(name)}), {cell}, null)"
            aggregates.append(f"max({cell}) as cell{index}")
        keyed_events = events.selectExpr(
            "*",
            f"{self.image_key_sql} as {KEY}",
            f"struct({', '.join(LOG_ORDER)}) as at",
            "true as is_new",
        )
        for buffered_values in parked:
            keyed_events = keyed_events.unionByName(
                buffered_values, allowMissingColumns=True
            )
        typed_values = [
            convert_column_sql(
                f"cell{index}.value", column.name, column.type, self.zone
            )
            for index, column in enumerate(self.schema.base)
        ]
        commit_info = (
            f"if(upserts > 0, struct(version, {literal(stamp)} as text), null)"
        )
        return apply_steps(
            keyed_events,
            self._merge_steps(
                aggregates, typed_values, commit_info, _table_no_columns(events)
            ),
        )

    def from_source(
        self, source: DataFrame, columns: Iterable[TargetColumn]
    ) -> DataFrame:
        """Convert the ``columns`` present in ``source`` to target types and add the stored key.

        The key uses the log's format: no trimming of decimal zeros and no time zone conversion.
        """
        typed_columns = target_columns(
            source, {column.name: column.type for column in columns}, self.zone
        )
        key_types = {
            c.name: "string" if c.type == "double" else c.type for c in self.schema.key
        }
        key_values = struct(*target_columns(source, key_types)).alias(KEY)
        key_exprs = [
            _logged_text_sql(f"{KEY}.{identifier(c.name)}", c) for c in self.schema.key
        ]
        return source.select(*typed_columns, key_values).withColumn(
            KEY, F.expr(self.key_sql(key_exprs))
        )

    def from_rows(
        self,
        df: DataFrame,
        position: Sequence[int],
        version: int,
        is_deleted: str = "false",
    ) -> DataFrame:
        """Convert target rows with update times to stored rows written at log ``position``.

        Columns missing from ``df`` become null, and a missing stored key is derived from the key
        columns. Rows matching the SQL predicate ``is_deleted`` become tombstones.
        """
        input_columns = set(df.columns)

        def cast_sql(name: str, target_type: str = "string") -> str:
            return f"cast({identifier(name) if name in input_columns else 'null'} as {target_type})"

        position_sql = _log_order_literal_sql(position)
        state_fields = {
            "written": f"if({is_deleted}, null, struct({position_sql}, null))",
            "deleted": f"if({is_deleted}, struct({position_sql}, null), null)",
            "upserts": "0",
            "created": "false",
            "snapshot_read": "false",
            "stamp_version": f"if({is_deleted}, null, {version})",
            "set_at": f"array_repeat(null, {len(self._tracked_names)})",
            "texts": f"array({', '.join(map(cast_sql, self.extras))})",
        }
        key_exprs = [_logged_text_sql(identifier(c.name), c) for c in self.schema.key]
        stored = df.selectExpr(
            *(
                f"{cast_sql(c.name, c.type)} as {identifier(c.name)}"
                for c in self.schema.base
            ),
            UPDATE_TIME_COLUMN,
            KEY if KEY in input_columns else f"{self.key_sql(key_exprs)} as {KEY}",
            _state_sql(state_fields),
        )
        return self.fill_added().on(stored)

    def fold(self, stored: DataFrame) -> DataFrame:
        """Merge stored rows into one row per key."""
        return apply_steps(stored, self.fold_steps(_table_no_columns(stored)))

    def fold_steps(self, group_by: Sequence[str] = ()) -> list[SelectStep]:
        """Return the steps for :meth:`fold`, grouping by the key and the ``group_by`` columns."""
        values = [identifier(column.name) for column in self.schema.base]
        values += [f"get({STATE}.texts, {index})" for index in range(len(self.extras))]
        aggregates = [
            f"{agg_func}({STATE}.{name}) as {name}"
            for name, agg_func in _ROW_STATE_AGGREGATES.items()
        ]
        aggregates.append(
            f"max(struct({STATE}.stamp_version as version, {UPDATE_TIME_COLUMN} as text)) as stamped"
        )
        for col_index, value in enumerate(values):
            position = f"coalesce(get({STATE}.set_at, {col_index}), {STATE}.written.at)"
            if col_index >= len(self.schema.base):
                # Rows stored before the column was added have no ``set_at`` entry for it.
                position = (
                    f"if({col_index} < cardinality({STATE}.set_at), {position}, null)"
                )
            aggregates.append(
                f"max(struct({position} as at, {value} as value)) as cell{col_index}"
            )
        typed_values = [
            f"cell{col_index}.value" for col_index in range(len(self.schema.base))
        ]
        return self._merge_steps(aggregates, typed_values, "stamped", group_by)

    def current(self, stored: DataFrame) -> DataFrame:
        """Return the rows visible to readers, retaining the key and state columns."""
        return apply_steps(stored, self.current_steps())

    def current_steps(self) -> list[SelectStep]:
        """Return the steps for :meth:`current`."""
        written = f"{STATE}.written"
        deleted = f"{STATE}.deleted"
        is_deleted = f"({written} is null or ({deleted}.at > {written}.at) is true)"
        if self.deletes != DeleteMode.FLAG:
            return [self.fill_added(), SelectStep(["*"], where=f"not {is_deleted}")]
        deleted_ms = f"if({is_deleted}, {deleted}.commit_ms, null) as {DELETED_MS}"
        return [
            self.fill_added(),
            SelectStep(["*", f"{is_deleted} as {IS_DELETED}", deleted_ms]),
        ]

    def fill_added(self, passthrough_columns: Sequence[str] = ()) -> SelectStep:
        """Return a step that converts the added columns' raw strings to their current types."""
        columns = [identifier(column.name) for column in self.schema.base] + [
            UPDATE_TIME_COLUMN
        ]
        for column in self.schema.added:
            value = convert_column_sql(
                self.text_sql(column.name), column.name, column.type, self.zone
            )
            columns.append(f"{value} as {identifier(column.name)}")
        return SelectStep([*columns, KEY, STATE, *passthrough_columns])

    def text_sql(self, name: str) -> str:
        """Build SQL for a column as a string: the raw value for added columns, otherwise a cast."""
        if name in self.extras:
            return f"get({STATE}.texts, {self.extras.index(name)})"
        return f"string({identifier(name)})"

    def set_at_sql(self, name: str) -> str:
        """Build SQL for the log position that set a column's current value, or null if none did."""
        index = self._tracked_names.index(name)
        position = f"coalesce(get({STATE}.set_at, {index}), {STATE}.written.at)"
        effective_position = self._unless_void(position, position, marks=f"{STATE}.")
        return f"if({index} < cardinality({STATE}.set_at), {effective_position}, null)"

    def key_sql(self, key_exprs: Sequence[str]) -> str:
        """Build SQL for the stored key from one string expression per key column."""
        if self.keys == KeyMode.TEXT:
            return f"concat_ws('{KEY_SEPARATOR}', {', '.join(key_exprs)})"
        parts = []
        for expr, column in zip(key_exprs, self.schema.key, strict=True):
            part = _canonical_number_sql(expr, column)
            for special_char in ("\\", KEY_SEPARATOR):
                escaped = "\\" + special_char
                part = f"replace({part}, {literal(special_char)}, {literal(escaped)})"
            parts.append(part)
        return f"concat_ws('{KEY_SEPARATOR}', {', '.join(parts)})"

    @property
    def _tracked_names(self) -> list[str]:
        return [*(column.name for column in self.schema.base), *self.extras]

    def _merge_steps(
        self,
        aggregates: Sequence[str],
        values: Sequence[str],
        commit_info: str,
        group_by: Sequence[str],
    ) -> list[SelectStep]:
        """Return steps that aggregate state and values into stored rows, nulling stale values."""
        base_columns = self.schema.base
        positions = [f"cell{index}.at" for index in range(len(self._tracked_names))]
        columns = []
        for index, (column, value) in enumerate(zip(base_columns, values, strict=True)):
            effective_value = (
                value if column.is_key else self._unless_void(positions[index], value)
            )
            columns.append(f"{effective_value} as {identifier(column.name)}")
        stored_position = f"if(place = written.at, null, coalesce(place, {_log_order_literal_sql(_UNSET_PLACE)}))"
        raw_values = (
            self._unless_void(positions[index], f"cell{index}.value")
            for index in range(len(base_columns), len(positions))
        )
        state_fields = {name: name for name in _ROW_STATE_AGGREGATES} | {
            "stamp_version": f"{commit_info}.version",
            "set_at": f"transform(array({', '.join(positions)}), place -> {stored_position})",
            "texts": f"array({', '.join(raw_values)})",
        }
        projection = [
            *columns,
            f"{commit_info}.text as {UPDATE_TIME_COLUMN}",
            KEY,
            _state_sql(state_fields),
            *group_by,
        ]
        return [
            SelectStep(aggregates, group_by=[KEY, *group_by]),
            SelectStep(projection),
            self.fill_added(group_by),
        ]

    def _unless_void(self, position: str, value: str, marks: str = "") -> str:
        """Build SQL that nulls ``value`` if a later full-row write or hard delete superseded it."""
        if self.whole_images:
            return f"if({position} < {marks}written.at, null, {value})"
        if self.deletes == DeleteMode.FLAG:
            return value
        return f"if({position} < {marks}deleted.at, null, {value})"


def current_rows(events: DataFrame, layout: RowLayout) -> DataFrame:
    """Return the result of applying one table's events to an empty target, without writing it."""
    return layout.current(layout.from_events(events)).drop(
        UPDATE_TIME_COLUMN, KEY, STATE
    )


def _table_no_columns(df: DataFrame) -> list[str]:
    return [TABLE_NO] if TABLE_NO in df.columns else []


def _state_sql(marks: Mapping[str, str]) -> str:
    # Cast each field separately: casting the whole struct stops Spark from pruning unused fields.
    fields = (
        f"cast({marks[name]} as {dtype}) as {name}"
        for name, dtype in _STATE_FIELD_TYPES.items()
    )
    return f"struct({', '.join(fields)}) as {STATE}"


def _log_order_literal_sql(position: Sequence[int]) -> str:
    return f"cast(struct({', '.join(map(str, position))}) as {LOG_ORDER_TYPE})"


def _canonical_number_sql(expr: str, column: TargetColumn) -> str:
    """Build SQL that normalizes a numeric string without the precision loss of a double."""
    if column.type in ("int", "bigint", WIDE_INTEGER):
        return f"coalesce(string(try_cast({expr} as bigint)), {expr})"
    if column.type in ("float", "double"):
        decimal_text = f"string(try_cast({expr} as decimal(38, 18)))"
        return f"coalesce(regexp_replace({decimal_text}, '[.]?0*$', ''), {expr})"
    return expr


def _logged_text_sql(value: str, column: TargetColumn) -> str:
    """Build SQL that formats a target value as in the log, with timestamps as epoch millis."""
    is_time = column.type == "string" and TIME_COLUMN_KEYWORD in column.name
    return datetime_to_millis_sql(value) if is_time else f"string({value})"
