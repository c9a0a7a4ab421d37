"""Sync entire databases using three writes per batch, regardless of the number of tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lakemirror.frames import cached, collect_bounded
from lakemirror.functions.conversion import VALUE_COLUMNS
from lakemirror.functions.sql_text import is_in_sql
from lakemirror.model import (
    MAX_COLUMNS,
    BatchId,
    DeleteMode,
    StartMode,
    TableName,
    TargetColumn,
)
from lakemirror.operators.catalog import COLUMN_KEY, primary_keys
from lakemirror.operators.cells import (
    CELL_KEY,
    convert_cells,
    latest_write_per_column_set,
    latest_write_per_cell,
    with_target_type,
    explode_cell_writes,
)
from lakemirror.operators.events import (
    DELETE,
    LOG_ORDER,
    LOG_ORDER_TYPE,
    TABLE,
    parse_messages,
)
from lakemirror.operators.keys import ROW_KEY, typed_image, with_row_key
from lakemirror.operators.lookup import LookupTable
from lakemirror.operators.portions import repartition_by_size
from lakemirror.operators.routing import (
    TABLE_PARTITION_SQL,
    UNROUTED,
    applied_ops,
    is_listed,
    rejection_reason,
    tables_to_df,
    table_partitions,
)
from lakemirror.operators.schema_changes import column_additions, evolved_columns
from lakemirror.session import checkpoint_df
from lakemirror.sinks.versioned import MergeOnReadSpec, VersionedTable
from lakemirror.sources.change_log import MESSAGE_COLUMNS, MESSAGE_SCHEMA

_CELLS_SCHEMA = f"db string, tbl string, row_key string, column_name string, at {LOG_ORDER_TYPE}, text string"
_ADDITIONS_SCHEMA = (
    "db string, tbl string, column_name string, file_no bigint, pos bigint, row_no int,"
    " msg_id bigint, item_no int, target_type string"
)
_DEAD_LETTER_SCHEMA = (
    f"{MESSAGE_SCHEMA}, reason string, db string, tbl string, op string"
)
_CATCH_UP = "catch-up"


class DatabaseMirror:
    """Mirrors all tables with a primary key in a set of databases to a shared ``location``.

    Rows are stored as text cells and schemas as rows, so no step depends on the number of tables.
    Values are cast on read. Deletes are ignored. Messages that cannot be applied go to a
    dead-letter table, so a table added in a later run is backfilled with its full history.
    """

    def __init__(
        self, spark: SparkSession, location: str, mode: StartMode = StartMode.INITIAL
    ) -> None:
        self._ops = applied_ops(mode, DeleteMode.IGNORE)
        self._keys: LookupTable | None = None
        self._catalog = VersionedTable(spark, f"{location}/catalog")
        self._additions = VersionedTable(spark, f"{location}/additions")
        self._kept = VersionedTable(spark, f"{location}/set_aside")
        self._retried = VersionedTable(spark, f"{location}/retried")
        self._cells = VersionedTable(
            spark,
            f"{location}/cells",
            partition_by=TABLE_PARTITION_SQL,
            folding=MergeOnReadSpec(
                CELL_KEY, lambda cells, _: latest_write_per_cell(cells)
            ),
            sort_by=ROW_KEY,
        )

    def start(
        self, columns: DataFrame, databases: Collection[str] | None = None
    ) -> None:
        """Start a run from the catalog ``columns``, optionally filtered to ``databases``.

        New tables with a primary key are registered and backfilled. Existing tables are unchanged.
        """
        if databases is not None:
            columns = columns.where(is_in_sql("db", map(str.lower, databases)))
        self._additions.create(_ADDITIONS_SCHEMA)
        self._kept.create(_DEAD_LETTER_SCHEMA)
        self._retried.create("msg_id bigint, reason string")
        self._cells.create(_CELLS_SCHEMA)
        run_no = self._catalog.create(
            columns.withColumn("joined_run", lit(0)).schema
        ).version
        keyed_tables = columns.join(primary_keys(columns), list(TABLE), "left_semi")
        new_tables = keyed_tables.join(self._catalog.read(), list(TABLE), "left_anti")
        self._catalog.append(new_tables.withColumn("joined_run", lit(run_no)))
        self._keys = LookupTable(checkpoint_df(primary_keys(self._catalog.read())))
        self._catch_up(BatchId(_CATCH_UP, run_no))

    def apply(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        """Apply one batch of raw messages. Call :meth:`start` first.

        Dead letters are committed first. A replay skips rows that are already stored, so a table
        added between attempts must be able to backfill its messages from the dead-letter table.
        """
        with cached(self._route(messages)) as routed:
            rejected = routed.where("reason is not null").select(
                "message.*", "reason", *TABLE, "op"
            )
            self._kept.append(rejected, batch_id)
            self._store(routed, batch_id)

    def set_aside(self) -> DataFrame:
        """Return the dead letters: messages that could not be applied on arrival.

        ``reason`` is the latest rejection reason, or null if the message has since been backfilled.
        """
        retried = self._retried.read().selectExpr("msg_id", "struct(reason) as retry")
        latest_reason = F.expr("if(retry is null, reason, retry.reason)")
        dead_letters = self._kept.read().join(retried, "msg_id", "left")
        return dead_letters.withColumn("reason", latest_reason).drop("retry")

    def overview(self) -> DataFrame:
        """Return the first run and stored counts for each table that is mirrored or has row events.

        ``caught_up`` counts writes backfilled by a later run, and ``set_aside`` counts writes that
        remain unapplied.
        """
        is_write = is_in_sql("op", self._ops)
        defaults = dict.fromkeys(
            ("stored_rows", "stored_cells", "caught_up", "set_aside"), "0"
        )

        def select_metrics(
            df: DataFrame, joined_run: str = "null", **counts: str
        ) -> DataFrame:
            metrics = (
                f"int({expr}) as {name}" for name, expr in (defaults | counts).items()
            )
            return df.selectExpr(*TABLE, f"int({joined_run}) as joined_run", *metrics)

        dead_letter_metrics = select_metrics(
            self.set_aside().where("op is not null"),
            caught_up=f"{is_write} and reason is null",
            set_aside=f"{is_write} and reason is not null",
        )
        return (
            select_metrics(self._catalog.read(), "joined_run")
            .union(
                select_metrics(
                    self._cells.read().select(*ROW_KEY).distinct(), stored_rows="1"
                )
            )
            .union(select_metrics(self.cells(), stored_cells="1"))
            .union(dead_letter_metrics)
            .groupBy(*TABLE)
            .agg(
                F.min("joined_run").alias("joined_run"),
                *(F.sum(c).alias(c) for c in defaults),
            )
        )

    def schemas(self) -> DataFrame:
        """Return one row per mirrored column, with its ``ordinal`` and ``target_type``."""
        columns = evolved_columns(self._catalog.read(), self._additions.read())
        return columns.where("origin != 'stamp'")

    def cells(self) -> DataFrame:
        """Return the non-null cells of all tables, each in the value column for its type."""
        cells = self._cells.read().where("text is not null").select("*", "at.msg_id")
        typed_cells = with_target_type(cells, checkpoint_df(self.schemas()))
        return (
            convert_cells(typed_cells)
            .where("not failed")
            .select(*CELL_KEY, *VALUE_COLUMNS)
        )

    def read(self, table: TableName) -> DataFrame:
        """Read one table, pivoting its cells into typed columns."""
        table_filter = is_listed([table])
        columns_df = (
            self.schemas()
            .where(table_filter)
            .select("ordinal", "column_name", "target_type")
        )
        columns = sorted(
            collect_bounded(columns_df, MAX_COLUMNS, f"columns in {table}")
        )
        if not columns:
            raise LookupError(f"{table} is not mirrored")
        column_filter = is_in_sql(
            "column_name", (column.column_name for column in columns)
        )
        row_images = (
            self._cells.read(
                partitions=table_partitions(tables_to_df(self._cells.spark, [table]))
            )
            .where(table_filter & F.expr(column_filter))
            .groupBy("row_key")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(column_name, text))) as image"
                )
            )
        )
        return row_images.select(
            *typed_image(TargetColumn(*column[1:]) for column in columns)
        )

    def _catch_up(self, batch_id: BatchId) -> None:
        """Replay dead letters for the tables added since the last completed backfill."""
        head = self._retried.commit()
        draft = head.successor("append", batch_id)
        if self._kept.commit().segments:
            new_tables = self._catalog.read().where(
                f"joined_run > {head.progress.get(_CATCH_UP, 0)}"
            )
            dead_letters = LookupTable(new_tables.select(*TABLE).distinct()).join(
                self._kept.read(), TABLE
            )
            with cached(self._route(dead_letters.select(*MESSAGE_COLUMNS))) as routed:
                self._store(routed, batch_id)
                draft = self._retried.add(draft, routed.select("msg_id", "reason"))
        self._retried.log.publish(draft)

    def _route(self, messages: DataFrame) -> DataFrame:
        """Parse messages once and classify them as writes, DDL statements or rejections.

        Writes have an ``image``. Rejections have the original ``message`` and a ``reason``.
        """
        parsed = parse_messages(repartition_by_size(messages), ["after"])
        enriched = self._keys.join(parsed, TABLE, "left")
        keyed_events = with_row_key(enriched.withColumnRenamed("after", "image"))
        is_in_scope = F.expr(f"key_columns is not null and op != '{DELETE}'")
        unrouted_reason = F.expr(f"if(key_columns is null, '{UNROUTED}', null)")
        reason = coalesce(rejection_reason(is_in_scope), unrouted_reason)
        return keyed_events.withColumn("reason", reason).selectExpr(
            *(*ROW_KEY, *LOG_ORDER, "op", "reason"),
            f"if(reason is null and {is_in_sql('op', self._ops)}, image, null) as image",
            "if(reason is null, history_record, null) as history_record",
            f"if(reason is null, null, struct({', '.join(MESSAGE_COLUMNS)})) as message",
        )

    def _store(self, routed: DataFrame, batch_id: BatchId | None) -> None:
        """Write the column additions first, then the row data."""
        additions = column_additions(routed.where("history_record is not null"))
        added_columns = additions.select(
            *COLUMN_KEY, *LOG_ORDER, "item_no", "target_type"
        )
        self._additions.append(added_columns, batch_id)
        cells = explode_cell_writes(
            latest_write_per_column_set(routed.where("image is not null"))
        )
        self._cells.append(latest_write_per_cell(cells), batch_id)
