"""Follow tables and columns through the statements that rename, drop or empty them.

A *mirror* is a table of the catalog, whatever it is called later. A *span* is the stretch of the
log, ``since`` one place and ``until`` another, in which a name means one and the same thing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lead,
    min_by,
    sort_array,
    struct,
)

from lakemirror.frames import evaluate_once
from lakemirror.functions.ddl import (
    MOVE_COLUMN,
    MOVE_TABLE,
    TRUNCATE,
    parse_actions_sql,
    strip_comments_sql,
)
from lakemirror.operators.events import LOG_ORDER, POSITION_COLUMNS, TABLE
from lakemirror.operators.schema_changes import parse_history_record
from lakemirror.session import checkpoint_df

# A place in log order, with the ``step`` of an action within its statement.
ACTION_ORDER_TYPE = (
    "struct<file_no:bigint,pos:bigint,row_no:int,msg_id:bigint,step:int>"
)
EVENT_ORDER_SQL = f"struct({', '.join(LOG_ORDER)}, 0 as step)"
MIN_ACTION_ORDER = (-1, 0, 0, 0, 0)


def action_order_sql(place: Sequence[int]) -> str:
    """A place as a literal of ``PLACE_TYPE``."""
    return f"cast(struct({', '.join(map(str, place))}) as {ACTION_ORDER_TYPE})"


_EVER = action_order_sql(MIN_ACTION_ORDER)
_NEVER = action_order_sql((2**63 - 1, 0, 0, 0, 0))


def parse_ddl_actions(events: DataFrame) -> DataFrame:
    """Each schema event with its ``ddl`` and its ``actions``, of which there may be none."""
    plain = evaluate_once(
        parse_history_record(events), plain=strip_comments_sql("coalesce(ddl, '')")
    )
    return plain.selectExpr(
        *TABLE, *LOG_ORDER, "ddl", f"{parse_actions_sql('plain', 'db')} as actions"
    )


def build_name_histories(keys: DataFrame, statements: DataFrame) -> DataFrame:
    """What :func:`statement_actions` make of each table that has ``key_columns`` in ``keys``.

    Per ``mirror``: the spans of its ``names``, its ``current`` name unless it is gone, the places
    of its ``truncations``, and the spans of the ``columns`` that any statement names, each with the
    ``id`` of the column that it means. ``history`` lists all its renames and drops in order.
    """
    actions = checkpoint_df(
        statements.where("cardinality(actions) > 0")
        .groupBy(*TABLE, *POSITION_COLUMNS)
        .agg(
            F.min("msg_id").alias("msg_id"),
            min_by("actions", "msg_id").alias("actions"),
        )
        .selectExpr(*LOG_ORDER, "inline(actions)")
        .selectExpr("*", f"struct({', '.join(LOG_ORDER)}, step) as at")
    )
    mirrors = keys.selectExpr("struct(db, tbl) as mirror", "key_columns")
    table_moves = actions.where(f"kind = '{MOVE_TABLE}'").selectExpr(
        "at", "table", "new_table"
    )
    names = _build_name_spans(table_moves, [], mirrors.select("mirror")).where(
        f"born.since = {_EVER}"
    )
    names = names.withColumn("mirror", col("born.name"))
    is_meant = expr("table = name and since < at and at <= until")
    own_actions = actions.join(
        names.select("mirror", "name", "since", "until"), is_meant
    )

    truncations = own_actions.where(f"kind = '{TRUNCATE}'").groupBy("mirror")
    column_moves = own_actions.where(f"kind = '{MOVE_COLUMN}'")
    columns = _build_name_spans(
        column_moves.select("mirror", "at", "column", "new_column"), ["mirror"]
    )
    column_id = f"if(born.since = {_EVER}, born.name, chr(0) || to_json(born)) as id"
    start = "span -> struct(span.since as at, to_json(array(span.name, span.source)) as move)"
    end = "span -> struct(span.until as at, '' as move)"
    # A column's first span appears with the first statement that names it, but changes no past.
    moved = f"filter(columns, span -> span.since != {_EVER})"
    moves = f"transform(names, {start}) || transform({moved}, {start}) || transform(names, {end})"
    return (
        mirrors.join(_collect_spans(names, "names"), "mirror")
        .join(_collect_spans(columns, "columns", column_id), "mirror", "left")
        .join(
            truncations.agg(collect_list("at").alias("truncations")), "mirror", "left"
        )
        .withColumn("columns", expr("coalesce(columns, array())"))
        .selectExpr(
            *("mirror", "key_columns", "names", "columns"),
            f"get(filter(names, span -> span.until = {_NEVER}), 0).name as current",
            "coalesce(truncations, array()) as truncations",
            f"sort_array({moves}) as history",
        )
    )


def span_contains_sql(span: str, place: str) -> str:
    """Whether ``place`` lies within ``span``."""
    return f"{span}.since < {place} and {place} <= {span}.until"


def column_id_sql(name: str, place: str) -> str:
    """The id of the column that a mirror with these ``columns`` calls ``name`` at ``place``."""
    meant = f"filter(columns, span -> span.name = {name} and {span_contains_sql('span', place)})"
    return f"coalesce(get({meant}, 0).id, {name})"


def current_name_sql(column_id: str) -> str:
    """What a mirror with these ``columns`` now calls a column; null if it was dropped."""
    own = f"filter(columns, span -> span.id = {column_id})"
    lasting = f"get(filter({own}, span -> span.until = {_NEVER}), 0).name"
    return f"if(cardinality({own}) = 0, {column_id}, {lasting})"


def key_columns_sql(place: str) -> str:
    """What a mirror's ``key_columns`` are called at ``place``."""
    is_renamed = (
        f"span.source = key.name and key.since < span.since and span.since < {place}"
    )
    follow = f"(key, span) -> if({is_renamed}, struct(span.name as name, span.since as since), key)"
    at_first = f"struct(original as name, {_EVER} as since)"
    return f"transform(key_columns, original -> aggregate(columns, {at_first}, {follow}).name)"


def _collect_spans(spans: DataFrame, name: str, *more: str) -> DataFrame:
    """A mirror's spans in order. It has no more of them than twice its statements' actions."""
    span = struct("since", "until", "name", "source", *map(expr, more))
    return spans.groupBy("mirror").agg(sort_array(collect_list(span)).alias(name))


def _build_name_spans(
    moves: DataFrame, scope: Sequence[str], unmoved: DataFrame | None = None
) -> DataFrame:
    """The spans of all names that ``moves`` mention, and of the names ``unmoved``.

    A move has the ``scope``, a place, a name and a new name, which is null for a drop. It leaves
    the old name empty and replaces whatever had the new one. Moves at one place happen at once. A
    span has the ``source`` name that it was renamed from, and the span in which it was ``born``.
    """
    real = moves.toDF(*scope, "at", "old", "new").where("old is distinct from new")
    starts = real.selectExpr(
        *scope,
        f"stack(4, old, {_EVER}, null, old, at, null, new, {_EVER}, null, new, at, old)"
        " as (name, since, source)",
    )
    if unmoved is not None:
        starts = starts.union(unmoved.selectExpr("*", _EVER, "null"))
    following = lead("since").over(Window.partitionBy(*scope, "name").orderBy("since"))
    spans = checkpoint_df(
        starts.where("name is not null")
        .groupBy(*scope, "name", "since")
        .agg(F.max("source").alias("source"))
        .withColumn("until", coalesce(following, expr(_NEVER)))
    )
    own = "struct(name, since)"
    previous = spans.selectExpr(
        *scope, "name as source", "until as since", f"{own} as previous"
    )
    spans = spans.join(previous, [*scope, "source", "since"], "left").selectExpr(
        "* except (previous)",
        f"coalesce(previous, {own}) as born",
        "previous is not null as moved",
    )
    # Each pass doubles the number of renames that a span looks back over.
    while not (spans := checkpoint_df(spans)).where("moved").isEmpty():
        earlier = spans.selectExpr(*scope, f"{own} as born", "born as earlier")
        spans = spans.join(earlier, [*scope, "born"]).selectExpr(
            "* except (born, earlier, moved)",
            "earlier as born",
            "earlier != born as moved",
        )
    return spans
