"""Target tables: typed lake tables that mirror source tables by primary key."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, replace
from typing import Any, NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from lakemirror.frames import SelectStep, apply_steps_sql
from lakemirror.functions.conversion import (
    VALUE_COLUMNS,
    WIDE_INTEGER,
    convert_column_sql,
    shortest_digits_sql,
)
from lakemirror.functions.sql_text import identifier, is_in_sql, literal
from lakemirror.model import (
    DEFAULT_ZONE,
    HASH_PARTITIONS,
    LOG_START,
    BatchId,
    DeleteMode,
    KeyMode,
    Position,
    TargetColumn,
    TargetSchema,
)
from lakemirror.operators.batch_summary import REPORT_FIELDS
from lakemirror.operators.events import LOG_ORDER_TYPE, POSITION_COLUMNS
from lakemirror.operators.key_filter import (
    MAYBE,
    SURELY_NOT,
    filter_by_keys,
    filter_by_keys_sql,
)
from lakemirror.operators.row_state import (
    DELETED_MS,
    IS_DELETED,
    KEY,
    SNAPSHOT_PLACE,
    STATE,
    RowLayout,
)
from lakemirror.sinks.commits import Commit
from lakemirror.sinks.versioned import MergeOnReadSpec, VersionedTable

CELL_SCHEMA = (
    "db string, tbl string, row_key string, column_name string,"
    " text_value string, long_value bigint, double_value double, bool_value boolean"
)
LAST_WRITE_SCHEMA = "db string, tbl string, row_key string, op string, file_no bigint, pos bigint, row_no int"
LOST_VALUE_SCHEMA = (
    f"{KEY} string, at {LOG_ORDER_TYPE}, op string, column_name string, text string"
)

# Sentinel that is greater than any real msg_id.
_MSG_ID_UPPER_BOUND = 2**62


class TargetOptions(NamedTuple):
    """Options persisted when a target is created, so that a restart cannot change them.

    Changes before ``start`` are never applied. Time strings and timestamps use time zone ``zone``.
    """

    deletes: DeleteMode = DeleteMode.IGNORE
    whole_images: bool = False
    start: Position = LOG_START
    keys: KeyMode = KeyMode.TEXT
    zone: str = DEFAULT_ZONE
    hash_partitions: int = HASH_PARTITIONS


class LoadProgress(NamedTuple):
    """Progress of an initial load. ``snapshot_rows`` does not count duplicate deliveries."""

    source_rows: int | None
    events_read: int = 0
    snapshot_rows: int = 0
    target_rows: int = 0


DEFAULT_OPTIONS = TargetOptions()


class Target:
    """A target table at ``location``, hash-partitioned by primary key.

    Values that fit no column are stored as rows of ``lost_values``. This keeps target rows narrow
    regardless of the event payload, and lets columns added later be backfilled.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = VersionedTable(
            spark,
            location,
            partition_by=lambda: self._partition_sql(KEY),
            folding=MergeOnReadSpec(
                [KEY], lambda df, commit: get_row_layout(commit).fold(df)
            ),
            sort_by=[KEY],
        )
        self.lost_values = VersionedTable(spark, f"{location}/lost_values")

    @property
    def layout(self) -> RowLayout:
        return get_row_layout(self.table.commit())

    @property
    def schema(self) -> TargetSchema:
        return self.layout.schema

    @property
    def options(self) -> TargetOptions:
        properties = self.table.commit().properties
        options = TargetOptions(*(properties[name] for name in TargetOptions._fields))
        return options._replace(
            deletes=DeleteMode(options.deletes),
            start=Position(*options.start),
            keys=KeyMode(options.keys),
        )

    @property
    def load_progress(self) -> LoadProgress | None:
        """The progress of the load from the log, if one has begun since the target was created."""
        progress = (
            self.table.commit().properties.get("load")
            if self.table.log.exists()
            else None
        )
        return progress and LoadProgress(**progress)

    @property
    def is_loaded(self) -> bool:
        """Whether a snapshot has been loaded since the target was created."""
        return self.table.commit().properties["loaded"]

    def includes(self, batch_id: BatchId | None) -> bool:
        """Return whether the batch has already been merged."""
        return self.table.commit().includes(batch_id)

    def create(
        self,
        schema: TargetSchema,
        options: TargetOptions = DEFAULT_OPTIONS,
        drop: bool = False,
    ) -> Target:
        """Create the target if it does not exist. With ``drop``, recreate it as an empty table."""
        if not schema.key:
            raise ValueError(f"{schema.table} has no primary key")
        conflicts = {IS_DELETED, DELETED_MS} & {
            column.name for column in schema.columns
        }
        if conflicts and options.deletes == DeleteMode.FLAG:
            raise ValueError(
                f"deletes cannot be flagged in {schema.table}, which has {conflicts}"
            )
        zone = ZoneInfo(options.zone).key
        layout = RowLayout(
            schema, options.deletes, options.whole_images, options.keys, zone
        )
        properties = options._asdict() | asdict(layout) | {"loaded": False}
        self.lost_values.create(LOST_VALUE_SCHEMA, drop=drop)
        self.table.create(layout.stored_ddl, properties, drop)
        return self

    def begin_load(self, source_rows: int | None) -> None:
        """Record the expected row count for a load from the change log."""
        commit = with_progress(
            self.table.commit().successor("begin"), LoadProgress(source_rows)
        )
        self.table.log.publish(commit)

    def progress_after(self, changes_df: DataFrame, events_read: int) -> LoadProgress:
        """Return the load progress with ``events_read`` added and ``changes_df`` applied."""
        head = self.table.commit()
        progress = self.load_progress
        layout = get_row_layout(head)
        state_columns = (KEY, STATE)
        incoming_df = layout.from_events(changes_df).select(*state_columns)
        stored_df = self.table.load(head, head.segments).select(*state_columns)
        candidates_df = filter_by_keys(stored_df, incoming_df, [KEY], MAYBE)

        def state_agg_sql(condition: str) -> str:
            written, deleted, is_read = (
                f"max(if({condition}, {STATE}.{field}, null))"
                for field in ("written.at", "deleted.at", "snapshot_read")
            )
            is_live = f"{written} is not null and ({deleted} > {written}) is not true"
            return f"struct({is_read} is true as is_read, {is_live} as is_live)"

        deltas = (
            f"count_if(new.{flag}) - count_if(old.{flag})"
            for flag in ("is_read", "is_live")
        )
        snapshot_delta, target_delta = (
            candidates_df.selectExpr("*", "true as is_old")
            .union(incoming_df.selectExpr("*", "false"))
            .groupBy(KEY)
            .agg(
                expr(f"{state_agg_sql('is_old')} as old"),
                expr(f"{state_agg_sql('true')} as new"),
            )
            .selectExpr(*deltas)
            .first()
        )
        return progress._replace(
            events_read=progress.events_read + events_read,
            snapshot_rows=progress.snapshot_rows + snapshot_delta,
            target_rows=progress.target_rows + target_delta,
        )

    def load(
        self, snapshot_df: DataFrame, start_position: Position = LOG_START
    ) -> Commit:
        """Overwrite the target with a timestamped snapshot in the target schema, one row per key.

        The same commit records ``start_position``, from which the change log is applied.
        """
        head = self.table.commit()
        stored_df = get_row_layout(head).from_rows(
            snapshot_df, SNAPSHOT_PLACE, head.version + 1
        )
        segments = [self.table.write(stored_df, rebalance=True)]
        properties = head.properties | {"start": start_position, "loaded": True}
        commit = head.successor("load", segments=segments, properties=properties)
        self.lost_values.create(LOST_VALUE_SCHEMA, drop=True)
        return self.table.log.publish(commit)

    def parked(self, column_names: Collection[str]) -> DataFrame:
        """Return values that arrived before their columns were added, each as an ``image`` map."""
        values_df = self.lost_values.read().where(
            is_in_sql("column_name", column_names)
        )
        return values_df.selectExpr(KEY, "at", "op", "map(column_name, text) as image")

    def retype(self, new_types: Mapping[str, str], raw_values_df: DataFrame) -> Commit:
        """Change columns to ``new_types`` and reconvert their values in a single commit.

        ``raw_values_df`` holds each row's stored key and a ``texts`` map of its raw source strings.
        """
        head = self.table.commit()
        layout = replace(
            get_row_layout(head), schema=get_row_layout(head).schema.retyped(new_types)
        )

        def reconvert_sql(column: TargetColumn) -> str:
            raw_value = f"__refill.texts[{literal(column.name)}]"
            value = convert_column_sql(raw_value, column.name, column.type, layout.zone)
            name = identifier(column.name)
            return f"{value} as {name}" if column.name in new_types else name

        backfill_df = raw_values_df.selectExpr(KEY, "struct(texts) as __refill")
        columns = [
            *map(reconvert_sql, layout.schema.base),
            *layout.core_columns[len(layout.schema.base) :],
        ]
        retyped_df = (
            self.table.scan(head).join(backfill_df, KEY, "left").selectExpr(*columns)
        )
        segments = [self.table.write(layout.fill_added().on(retyped_df))]
        commit = head.successor(
            "retype", segments=segments, report={"types": dict(new_types)}
        )
        return self.table.log.publish(with_layout(commit, layout))

    def correct(
        self, df: DataFrame, delete_condition: str, report: Mapping[str, Any]
    ) -> Commit:
        """Delete the given rows that match the SQL ``delete_condition`` and upsert the rest.

        Corrections are written in a single commit. They take precedence over all changes up to
        the latest applied log position, including late-arriving ones.
        """
        commit = self.table.commit().successor("correct", report=dict(report))
        log_order = (*self.position_reached(), _MSG_ID_UPPER_BOUND + commit.version)
        stored_df = get_row_layout(commit).from_rows(
            df, log_order, commit.version, delete_condition
        )
        return self.table.log.publish(self.table.add(commit, stored_df))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the target, by default the latest."""
        return self.read_keyed(version).drop(KEY)

    def read_keyed(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's stored key."""
        return self._current(version).drop(STATE)

    def read_sql(self) -> str:
        """Build a standalone Spark SQL query that reads the latest version from its files."""
        head = self.table.commit()
        layout, (compacted, bases, deltas) = get_row_layout(head), self.table.layers(
            head
        )
        select_list = ", ".join(layout.core_columns)
        if compacted:
            queries = [self.table.load_sql(select_list, compacted)]
        else:
            empty_sql = (
                f"select inline(cast(array() as array<struct<{layout.stored_ddl}>>))"
            )
            queries = [SelectStep(layout.core_columns, where="false").over(empty_sql)]
        if deltas:
            base_sql, delta_sql = (
                self.table.load_sql(select_list, segments)
                for segments in (bases, deltas)
            )
            changed_sql = f"{filter_by_keys_sql(base_sql, delta_sql, [KEY], MAYBE)} union all {delta_sql}"
            queries.append(filter_by_keys_sql(base_sql, delta_sql, [KEY], SURELY_NOT))
            queries.append(
                apply_steps_sql(
                    changed_sql, [*layout.fold_steps(), SelectStep(layout.core_columns)]
                )
            )
        drop_metadata = SelectStep([f"* except ({KEY}, {STATE})"])
        return apply_steps_sql(
            " union all ".join(queries), [*layout.current_steps(), drop_metadata]
        )

    def read_traced(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's lineage in a ``_trace`` struct.

        The struct holds the ``op`` and log position of the row's last write, the number of messages
        that upserted it (``upserts``), and whether one of them ``created`` it.
        """
        position = ", ".join(f"{STATE}.written.at.{name}" for name in POSITION_COLUMNS)
        trace = (
            f"struct({STATE}.written.op, {position}, {STATE}.upserts, {STATE}.created)"
        )
        return self._current(version).selectExpr(
            f"* except ({KEY}, {STATE})", f"{trace} as _trace"
        )

    def look_up(self, *key_values: object) -> DataFrame:
        """Look up a row by primary key, scanning only its hash partition."""
        head = self.table.commit()
        key_sql = get_row_layout(head).key_sql(
            [literal(str(value)) for value in key_values]
        )
        lookup_df = self.table.spark.sql(
            f"select {key_sql}, {self._partition_sql(key_sql)}"
        )
        stored_key, partition = lookup_df.first()
        matched_df = self.table.scan(head, [str(partition)]).where(
            col(KEY) == stored_key
        )
        return get_row_layout(head).current(matched_df).drop(KEY, STATE)

    def position_reached(self) -> Position:
        """Return the highest applied log position, or one before the log start if there is none."""
        max_position_sql = f"max(greatest({STATE}.written.at, {STATE}.deleted.at))"
        *position, _ = (
            self.table.read().selectExpr(max_position_sql).first()[0] or SNAPSHOT_PLACE
        )
        return Position(*position)

    def merge_reports(self) -> DataFrame:
        """Return per-merge metrics: applied events, failed conversions and unknown values."""
        return (
            self.table.reports(REPORT_FIELDS)
            .where("operation = 'merge'")
            .drop("operation")
        )

    def load_reports(self) -> DataFrame:
        """Return the :class:`LoadProgress` and completion metrics of each ``version`` of a load."""
        fields = ", ".join(f"{name} bigint" for name in LoadProgress._fields)
        return (
            self.table.reports(f"load struct<{fields}>")
            .where("load is not null")
            .selectExpr(
                *("version", "load.*"),
                "try_divide(load.snapshot_rows, load.source_rows) as share_loaded",
                "(load.snapshot_rows >= load.source_rows) is true as complete",
            )
        )

    def deciding_cells(self, column_names: Collection[str]) -> DataFrame:
        """Return the winning write's position (``at``) and ``text`` per stored key and column."""
        layout = self.layout
        cells = ", ".join(
            f"struct({literal(name)} as column_name, {layout.set_at_sql(name)} as at,"
            f" {layout.text_sql(name)} as text)"
            for name in column_names
        )
        return self._current().selectExpr(KEY, f"inline(array({cells}))")

    def cells(self) -> DataFrame:
        """Unpivot the non-null cells into ``CELL_SCHEMA``, which is the same for all targets."""
        cells = ", ".join(_cell_sql(column) for column in self.schema.columns)
        has_value = " or ".join(f"{name} is not null" for name in VALUE_COLUMNS)
        return self.by_row_key(f"inline(array({cells}))").where(has_value)

    def last_writes(self) -> DataFrame:
        """Return the op and log position of each row's last write, in ``LAST_WRITE_SCHEMA``."""
        written = f"{STATE}.written"
        return self.by_row_key(
            f"{written}.op", *(f"{written}.at.{name}" for name in POSITION_COLUMNS)
        )

    def by_row_key(self, *expressions: str, version: int | None = None) -> DataFrame:
        """Select ``db``, ``tbl``, ``row_key`` and ``expressions`` for each row of a version."""
        db, tbl = map(literal, self.schema.table)
        id_columns = (
            f"{db} as db",
            f"{tbl} as tbl",
            f"{self.layout.row_key_sql} as row_key",
        )
        return self._current(version).selectExpr(*id_columns, *expressions)

    def _current(self, version: int | None = None) -> DataFrame:
        commit = self.table.commit(version)
        return get_row_layout(commit).current(self.table.scan(commit))

    def _partition_sql(self, key_sql: str) -> str:
        # Spark shuffles by the same hash, so each merge task touches only a few partitions.
        return f"pmod(hash({key_sql}), {self.options.hash_partitions})"


def get_row_layout(commit: Commit) -> RowLayout:
    """Return the target's row layout as of ``commit``."""
    properties = commit.properties
    return RowLayout(
        TargetSchema.from_dict(properties["schema"]),
        DeleteMode(properties["deletes"]),
        properties["whole_images"],
        KeyMode(properties["keys"]),
        properties["zone"],
        properties["extras"],
    )


def with_layout(commit: Commit, layout: RowLayout) -> Commit:
    """Return the unpublished ``commit`` with its schema and properties updated to ``layout``."""
    if layout == get_row_layout(commit):
        return commit
    schema = StructType.fromDDL(layout.stored_ddl).jsonValue()
    return replace(commit, schema=schema, properties=commit.properties | asdict(layout))


def with_progress(commit: Commit, progress: LoadProgress) -> Commit:
    """Return the unpublished ``commit`` with the load progress in its properties and report."""
    update = {"load": progress._asdict()}
    return replace(
        commit, properties=commit.properties | update, report=commit.report | update
    )


def _cell_sql(column: TargetColumn) -> str:
    # Widen floats via their shortest decimal form, so that 1.64 doesn't become 1.6399999856948853.
    name = identifier(column.name)
    value = shortest_digits_sql(name) if column.type == "float" else name
    output_type = "string" if column.type == WIDE_INTEGER else column.type
    values = (
        f"cast({value if output_type in types else 'null'} as {types[-1]}) as {value_column}"
        for value_column, types in VALUE_COLUMNS.items()
    )
    return f"struct({literal(column.name)} as column_name, {', '.join(values)})"
