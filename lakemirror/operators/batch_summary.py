"""Per-target summary of a micro-batch: added columns, event counts and unstorable values.

``routed`` is a batch of parsed messages, each tagged with its target's ``TABLE_NO``. Messages to
apply have an ``image``, and those that may need quarantining keep the full ``message``. Only one
row per target and the columns added by DDL are collected to the driver, regardless of which column
names appear in the payloads.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.frames import collect_bounded, create_local_df
from lakemirror.functions.conversion import is_unconvertible_sql, column_type_sql
from lakemirror.model import MAX_COLUMNS, TABLE_NO, TargetColumn, TargetSchema
from lakemirror.operators.catalog import COLUMN_KEY
from lakemirror.operators.events import ALL_OPS, DELETE, LOG_ORDER
from lakemirror.operators.lookup import join_lookup
from lakemirror.operators.routing import is_listed
from lakemirror.operators.schema_changes import column_additions

REPORT_FIELDS = (
    "events map<string,bigint>, failed_conversions bigint, unknown_values bigint"
)

_TYPES_SCHEMA = f"{TABLE_NO} int, column_name string, target_type string"
_EXPLODE_CELLS_SQL = (
    f"posexplode_outer(if(op = '{DELETE}', null, image)) as (place, column_name, text)"
)
_IS_UNKNOWN_COLUMN = "column_name is not null and target_type is null"
_IS_CONVERSION_FAILURE = is_unconvertible_sql("text", "target_type")


class TableBatchStats(NamedTuple):
    """Statistics for one target in one batch.

    ``messages`` is the total, ``events`` counts applied events per op, and ``kept_whole`` counts
    messages retained in full. The last two fields count values that fail type conversion and
    values whose column is missing from the target.
    """

    messages: int
    events: dict[str, int]
    kept_whole: int
    failed_conversions: int
    unknown_values: int

    @property
    def has_losses(self) -> bool:
        return bool(self.failed_conversions or self.unknown_values)

    @property
    def report(self) -> dict[str, object]:
        """The values of ``REPORT_FIELDS``, keyed by field name."""
        names = ("events", "failed_conversions", "unknown_values")
        return {name: getattr(self, name) for name in names}


class BatchSummary(NamedTuple):
    """A batch's evolved ``schemas`` and statistics, keyed by target number.

    ``tables`` has an entry for each target with messages; all others are counted under ``None``.
    """

    schemas: Mapping[int, TargetSchema]
    tables: Mapping[int | None, TableBatchStats]


def summarise_batch(
    routed: DataFrame, schemas: Mapping[int, TargetSchema]
) -> BatchSummary:
    """Compute a batch's evolved schemas and statistics for all targets at once."""
    evolved_schemas = _evolve_schemas(
        routed.where("history_record is not null"), schemas
    )
    return BatchSummary(evolved_schemas, _collect_table_stats(routed, evolved_schemas))


def find_unstorable_values(
    changes: DataFrame, schema: TargetSchema, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``column_name`` and ``text`` for each value ``schema`` cannot store."""
    return (
        changes.selectExpr(*keep_cols, _EXPLODE_CELLS_SQL)
        .selectExpr(
            "*", f"{column_type_sql('column_name', schema.columns)} as target_type"
        )
        .where(f"{_IS_UNKNOWN_COLUMN} or {_IS_CONVERSION_FAILURE}")
        .drop("place", "target_type")
    )


def _collect_table_stats(
    routed: DataFrame, schemas: Mapping[int, TargetSchema]
) -> dict[int | None, TableBatchStats]:
    is_first = "coalesce(place, 0) = 0"
    per_op = (
        f"'{op}', count_if({is_first} and is_applied and op = '{op}')" for op in ALL_OPS
    )
    aggregates = (
        f"count_if({is_first})",
        f"map_filter(map({', '.join(per_op)}), (_, events) -> events > 0)",
        f"count_if({is_first} and is_whole)",
        f"count_if({_IS_CONVERSION_FAILURE})",
        f"count_if({_IS_UNKNOWN_COLUMN})",
    )
    flags = ("image is not null as is_applied", "message is not null as is_whole")
    cells = routed.selectExpr(TABLE_NO, "msg_id", "op", *flags, _EXPLODE_CELLS_SQL)
    columns = [
        (n, c.name, c.type) for n, schema in schemas.items() for c in schema.columns
    ]
    column_types = create_local_df(routed.sparkSession, columns, _TYPES_SCHEMA)
    typed_cells = join_lookup(cells, column_types, [TABLE_NO, "column_name"], "left")
    per_table = typed_cells.groupBy(TABLE_NO).agg(*map(expr, aggregates))
    rows = collect_bounded(per_table, len(schemas) + 1, "tables in one batch")
    return {table_no: TableBatchStats(*counts) for table_no, *counts in rows}


def _evolve_schemas(
    ddl_events: DataFrame, schemas: Mapping[int, TargetSchema]
) -> dict[int, TargetSchema]:
    """Return ``schemas`` extended with the columns added by ``ddl_events``."""
    earliest = f"min(struct(struct({', '.join(LOG_ORDER)}, item_no), target_type, column_comment))"
    target_events = ddl_events.where(
        is_listed([schema.table for schema in schemas.values()])
    )
    additions = column_additions(target_events).groupBy(*COLUMN_KEY).agg(expr(earliest))
    added = defaultdict(list)
    for *table, name, addition in collect_bounded(
        additions, len(schemas) * MAX_COLUMNS, "columns"
    ):
        added_at, target_type, comment = addition
        added[*table].append(
            TargetColumn(name, target_type, False, comment or "", tuple(added_at))
        )
    return {
        table_no: schema.widened(added[schema.table])
        for table_no, schema in schemas.items()
    }
