"""Mirror entire databases exactly, including deletes, truncations, drops and renames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lakemirror.frames import cached, side_by_side
from lakemirror.functions.sql_text import is_in_sql
from lakemirror.model import BatchId, TableName
from lakemirror.operators import name_history
from lakemirror.operators.catalog import primary_keys
from lakemirror.operators.cells import (
    CELL_KEY,
    latest_write_per_cell,
    filter_since_last_delete,
)
from lakemirror.operators.events import (
    ALL_OPS,
    DELETE,
    KEY_IMAGE,
    LOG_ORDER,
    POSITION_COLUMNS,
    TABLE,
    all_events,
)
from lakemirror.operators.keys import ROW_KEY, with_row_key
from lakemirror.operators.lookup import join_lookup
from lakemirror.operators.portions import repartition_by_size
from lakemirror.operators.routing import (
    TABLE_PARTITION_SQL,
    is_listed,
    table_partitions,
)
from lakemirror.sinks.commits import Commit
from lakemirror.sinks.versioned import MergeOnReadSpec, VersionedTable

_CELL_SCHEMA = (
    "generation int, db string, tbl string, row_key string, column_name string,"
    f" at {name_history.ACTION_ORDER_TYPE}, text string"
)


class TrueMirror:
    """Mirrors all catalog tables with a primary key to a shared ``location`` as text cells.

    Cells are keyed by stable table and column IDs rather than names, so in-order DDL only updates
    the small name history table. Late-arriving DDL changes how already applied row events resolve.
    The affected table then starts a new *generation*, which is rebuilt from the stored events.
    Other tables are unaffected.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._keys = VersionedTable(spark, f"{location}/keys")
        self._statements = VersionedTable(spark, f"{location}/statements")
        self._histories = VersionedTable(spark, f"{location}/histories")
        self._events = VersionedTable(spark, f"{location}/events", TABLE_PARTITION_SQL)
        self._cells = VersionedTable(
            spark,
            f"{location}/cells",
            TABLE_PARTITION_SQL,
            MergeOnReadSpec(
                ["generation", *CELL_KEY],
                lambda cells, _: latest_write_per_cell(cells, "generation"),
            ),
            sort_by=ROW_KEY,
        )

    def create(self, columns: DataFrame) -> None:
        """Create the mirror, if missing, for catalog tables in ``columns`` with a primary key."""
        if not self._keys.log.exists():
            self._keys.overwrite(primary_keys(columns))
        self._cells.create(
            _CELL_SCHEMA, {"histories": None, "reached": name_history.MIN_ACTION_ORDER}
        )

    def apply(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        """Apply one batch of raw messages. The final commit makes it visible atomically."""
        head = self._cells.commit()
        if head.includes(batch_id):
            return
        parsed = all_events(repartition_by_size(messages), KEY_IMAGE)
        with cached(
            parsed.select(*TABLE, *LOG_ORDER, "op", "image", "history_record")
        ) as events:
            row_events = events.where(
                f"image is not null and {is_in_sql('op', ALL_OPS)}"
            ).selectExpr(*TABLE, f"{name_history.EVENT_ORDER_SQL} as at", "op", "image")
            statements = name_history.parse_ddl_actions(
                events.where("history_record is not null")
            )
            with side_by_side(messages.sparkSession) as submit:
                submit(lambda: self._events.append(row_events, batch_id))
                self._statements.append(statements, batch_id)
                version = head.properties["histories"]
                if (
                    version is None
                    or not statements.where("cardinality(actions) > 0").isEmpty()
                ):
                    version = self._histories.overwrite(
                        self._new_histories(head)
                    ).version
            histories = self._histories.read(version)
            cells = _cells_of(row_events, histories)
            if head.properties["histories"] not in (None, version):
                cells = cells.union(self._rebuilt(histories.where("is_rebuilt")))
            max_position = row_events.agg(F.max("at")).first()[0] or ()
            high_water_mark = max(
                tuple(max_position), tuple(head.properties["reached"])
            )
            properties = {"histories": version, "reached": high_water_mark}
            draft = head.successor("apply", batch_id, properties=properties)
            self._cells.log.publish(
                self._cells.add(draft, latest_write_per_cell(cells, "generation"))
            )

    def cells(self, tables: Collection[TableName] | None = None) -> DataFrame:
        """Return non-null cells under their current names, optionally filtered to ``tables``."""
        head = self._cells.commit()
        if head.properties["histories"] is None:
            return self._cells.scan(head).selectExpr(*CELL_KEY, "text as value_text")
        mirrors = self._histories.read(head.properties["histories"]).where(
            "current is not null"
        )
        partitions = None
        if tables is not None:
            mirrors = mirrors.select("*", "current.*").where(is_listed(tables))
            partitions = table_partitions(mirrors.select("mirror.*"))
        last_truncate = "array_max(truncations) as emptied"
        mirrors = mirrors.selectExpr(
            "mirror.*", "generation", "current", last_truncate, "columns"
        )
        stored_cells = self._cells.scan(head, partitions)
        renamed_cells = (
            join_lookup(
                stored_cells, mirrors, [*TABLE, "generation"], salt_by="row_key"
            )
            .where("emptied is null or at > emptied")
            .selectExpr(
                *(
                    "current.*",
                    "row_key",
                    "at",
                    "text",
                    "column_name is null as is_delete",
                ),
                f"{name_history.current_name_sql('column_name')} as column_name",
            )
        )
        live_cells = filter_since_last_delete(
            renamed_cells.where("is_delete or column_name is not null")
        )
        return live_cells.where("text is not null").selectExpr(
            *CELL_KEY, "text as value_text"
        )

    def schema_log(self) -> DataFrame:
        """Return every DDL statement received and whether it was ``applied`` to a mirror."""
        histories = self._histories.read(self._cells.commit().properties["histories"])
        applied_positions = histories.selectExpr(
            "inline(history.at || truncations)"
        ).select(*POSITION_COLUMNS)
        applied = applied_positions.distinct().withColumn("applied", lit(True))
        statements = self._statements.read().drop("actions")
        return statements.join(applied, list(POSITION_COLUMNS), "left").fillna(
            {"applied": False}
        )

    def _new_histories(self, head: Commit) -> DataFrame:
        """Recompute the name histories and flag the mirrors that need a rebuild.

        ``is_rebuilt`` is set if a history changed at a position before the last applied row event.
        """
        histories = name_history.build_name_histories(
            self._keys.read(), self._statements.read()
        )
        if head.properties["histories"] is None:
            return histories.selectExpr("*", "false as is_rebuilt", "0 as generation")
        previous = self._histories.read(head.properties["histories"])
        is_before_high_water_mark = f"move -> move.at < {name_history.action_order_sql(head.properties['reached'])}"
        return histories.join(
            previous.selectExpr("mirror", "struct(*) as old"), "mirror"
        ).selectExpr(
            "* except (old)",
            f"filter(history, {is_before_high_water_mark}) != filter(old.history, {is_before_high_water_mark}) as is_rebuilt",
            "old.generation + int(is_rebuilt) as generation",
        )

    def _rebuilt(self, histories: DataFrame) -> DataFrame:
        """Rebuild the given mirrors' cells from the stored events.

        Only the partitions for their current and former table names are scanned.
        """
        partitions = table_partitions(histories.selectExpr("inline(names.name)"))
        return _cells_of(
            repartition_by_size(self._events.read(partitions=partitions), "at"),
            histories,
        )


def _cells_of(events: DataFrame, histories: DataFrame) -> DataFrame:
    """Explode row events into cells, resolving table names to mirrors as of each event."""
    span_sql = "struct(since, until, mirror, generation, key_columns, columns)"
    spans_by_name = (
        histories.selectExpr("*", "inline(names)")
        .groupBy("name.db", "name.tbl")
        .agg(expr(f"collect_list({span_sql}) as bearers"))
    )
    resolved_events = (
        join_lookup(events, spans_by_name, TABLE, salt_by="at")
        .selectExpr(
            "*",
            f"inline(filter(bearers, span -> {name_history.span_contains_sql('span', 'at')}))",
        )
        .withColumn("key_columns", expr(name_history.key_columns_sql("at")))
    )
    return (
        with_row_key(resolved_events)
        .where("row_key is not null")
        .selectExpr(
            "*", f"explode_outer(if(op = '{DELETE}', null, image)) as (name, text)"
        )
        .selectExpr(
            *("generation", "mirror.*", "row_key"),
            f"{name_history.column_id_sql('name', 'at')} as column_name",
            *("at", "text"),
        )
    )
