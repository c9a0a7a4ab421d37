"""Track primary key changes, which are logged as a delete and a create at the same position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lakemirror.operators.events import (
    CREATE,
    DELETE,
    POSITION_COLUMNS,
    TABLE,
    position_chunk,
)
from lakemirror.operators.ordered import Ordering, min_after, with_running_aggregates
from lakemirror.operators.skew import join_skewed
from lakemirror.session import checkpoint_df


def find_key_changes(events: DataFrame) -> DataFrame:
    """Find positions that delete exactly one ``old_key`` and create one different ``new_key``."""

    def single_key_sql(op: str) -> str:
        key = f"if(op = '{op}', row_key, null)"
        return f"if(min({key}) = max({key}), min({key}), null)"

    keys = (
        expr(f"{single_key_sql(DELETE)} as old_key"),
        expr(f"{single_key_sql(CREATE)} as new_key"),
    )
    return (
        events.groupBy("pos", "file_no", "row_no", *TABLE)
        .agg(*keys)
        .where("old_key != new_key")
    )


def resolve_key_chains(key_changes: DataFrame) -> DataFrame:
    """Add each key change's ``final_key`` and the number of ``hops`` needed to reach it.

    Uses pointer jumping: each iteration replaces a change's pointer with its successor's, so a
    chain of n changes takes log n joins and is never collected on one node.
    """
    links = checkpoint_df(_with_successor(key_changes))
    while not links.where("next is not null").isEmpty():
        links = checkpoint_df(_jump_pointers(links))
    return links.select(*TABLE, "position.*", "old_key", "new_key", "final_key", "hops")


def _with_successor(key_changes: DataFrame) -> DataFrame:
    """Add ``next``: the position of the next change whose old key is this change's new key."""
    endpoints = key_changes.selectExpr(
        *TABLE,
        *POSITION_COLUMNS,
        f"struct({', '.join(POSITION_COLUMNS)}) as position",
        "old_key",
        "stack(2, old_key, true, new_key, false) as (key, leaves)",
    )
    linked = with_running_aggregates(
        endpoints,
        Ordering(["key", *TABLE], POSITION_COLUMNS, position_chunk()),
        next=min_after(when(col("leaves"), col("position"))),
    )
    return linked.where("not leaves").selectExpr(
        *TABLE,
        "position",
        "old_key",
        "key as new_key",
        "key as final_key",
        "1L as hops",
        "next",
    )


def _jump_pointers(links: DataFrame) -> DataFrame:
    successors = links.selectExpr(
        "struct(db, tbl, position as next) as link",
        "struct(final_key, hops, next) as ahead",
    )
    # Exclude resolved changes from the join, where their null pointers would skew one partition.
    unresolved = links.where("next is not null").selectExpr(
        "*", "struct(db, tbl, next) as link"
    )
    advanced = join_skewed(
        unresolved, successors, "link", salt_by="position"
    ).withColumns(
        {
            "final_key": col("ahead.final_key"),
            "hops": expr("hops + ahead.hops"),
            "next": col("ahead.next"),
        }
    )
    return links.where("next is null").unionByName(advanced.drop("link", "ahead"))
