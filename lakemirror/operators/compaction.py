"""Log compaction: select the messages needed to rebuild the current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode_outer,
    isnull,
    map_keys,
    struct,
    when,
)

from lakemirror.frames import with_hash_prefix
from lakemirror.operators.cells import latest_write_per_cell, filter_since_last_delete
from lakemirror.operators.events import (
    ALL_OPS,
    DELETE,
    POSITION_COLUMNS,
    SCHEMA,
    TABLE,
    all_events,
    images_digest,
)
from lakemirror.operators.keys import ROW_KEY, with_catalog_key
from lakemirror.operators.portions import target_partition_count


def select_retained_messages(messages: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the ``msg_id`` of each message to retain, with the reason in ``kept_as``.

    For each row, retain its last ``delete`` and any later events that hold a column's latest
    ``values``. All ``schema`` events and ``keyless`` row events are retained after deduplication.
    """
    is_schema = col("kind") == SCHEMA
    events = all_events(messages).where(is_schema | col("op").isin(*ALL_OPS))
    retention_reason = (
        when(is_schema, "schema")
        .when(isnull("row_key"), "keyless")
        .when(col("op") == DELETE, "delete")
        .otherwise("values")
    )
    # Give each keyless event a synthetic key that only its duplicates share.
    synthetic_key = when(
        isnull("row_key"), struct(*POSITION_COLUMNS, "op", images_digest())
    )
    # Among duplicates the smallest msg_id must sort last, so order by its bitwise complement.
    writes = with_catalog_key(events, columns).select(
        *TABLE,
        struct("row_key", synthetic_key).alias("row_key"),
        struct(*POSITION_COLUMNS, bitwise_not("msg_id").alias("complement")).alias(
            "at"
        ),
        retention_reason.alias("text"),
        when(retention_reason == "values", map_keys("after")).alias("names"),
    )
    # Only the latest write per row and column set can be retained. Repartition by row key before
    # exploding to avoid shuffling cells.
    cells = (
        writes.groupBy(*with_hash_prefix(*ROW_KEY, "names"))
        .agg(F.max(struct("at", "text")).alias("last"))
        .repartition(target_partition_count(messages), *ROW_KEY)
        .select(*ROW_KEY, "last.*", explode_outer("names").alias("column_name"))
    )
    retained_cells = filter_since_last_delete(latest_write_per_cell(cells))
    return retained_cells.selectExpr(
        "~at.complement as msg_id", "text as kept_as"
    ).distinct()
