"""Reconcile a source table with its target.

``source`` must already be converted to the target schema, and determines which columns are
compared. Comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from lakemirror.functions.date_math import floor_to
from lakemirror.functions.sql_text import identifier, literal
from lakemirror.model import TableName

MISSING = "missing"
EXTRA = "extra"
DIFFERENT = "different"


def compare_counts(
    table_pairs: Mapping[TableName, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Compare row counts per table. A target is ``complete`` if it has at least the source's count."""

    def count_rows(table: TableName, source: DataFrame, target: DataFrame) -> DataFrame:
        combined = source.selectExpr("true as is_source").union(
            target.selectExpr("false")
        )
        return combined.selectExpr(
            f"{literal(table.db)} as db",
            f"{literal(table.tbl)} as tbl",
            "count_if(is_source) as source_rows",
            "count_if(not is_source) as target_rows",
        )

    counts = reduce(
        DataFrame.union,
        (count_rows(table, *pair) for table, pair in table_pairs.items()),
    )
    return counts.selectExpr(
        "*",
        "target_rows - source_rows as difference",
        "target_rows >= source_rows as complete",
        "target_rows = source_rows as counts_equal",
    )


def compare_rows(
    source: DataFrame,
    target: DataFrame,
    key_columns: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key where source and target differ, excluding the ``ignore`` columns.

    Each row contains the key, the ``finding``, the ``differing_columns`` if the key exists on both
    sides, and the full rows as ``source_row`` and ``target_row``.
    """
    quoted_keys = [identifier(name) for name in key_columns]
    joined = source.selectExpr(*quoted_keys, "struct(*) as source_row").join(
        target.selectExpr(*quoted_keys, "struct(*) as target_row"),
        list(key_columns),
        "full",
    )
    mismatch_exprs = (
        f"if(source_row.{quoted} <=> target_row.{quoted}, null, {literal(name)})"
        for name, quoted in zip(
            source.columns, map(identifier, source.columns), strict=True
        )
        if name not in ignore
    )
    in_both = "source_row is not null and target_row is not null"
    diff_sql = (
        f"if({in_both}, nullif(concat_ws(',', {', '.join(mismatch_exprs)}), ''), null)"
    )
    finding = (
        when(isnull("target_row"), MISSING)
        .when(isnull("source_row"), EXTRA)
        .when(isnotnull("differing_columns"), DIFFERENT)
    )
    return (
        joined.withColumn("differing_columns", expr(diff_sql))
        .withColumn("finding", finding)
        .where("finding is not null")
    )


def compare_ranges(
    source: DataFrame, target: DataFrame, key_column: str, width: int
) -> DataFrame:
    """Compare counts and checksums per range of ``width`` keys, shuffling only the aggregates.

    Each checksum sums 120 bits of every row's digest, so it is independent of row order but
    detects a value that moves to another row or column.
    """
    row_fields = ", ".join(
        # Adding zero normalizes -0.0 to 0.0, so equal values get the same digest.
        f"{identifier(name)}{' + 0' * (data_type in ('float', 'double'))} as c{index}"
        for index, (name, data_type) in enumerate(source.dtypes)
    )
    range_start = floor_to(col(key_column), width).alias("range_start")
    digest = expr(f"sha2(to_json(struct({row_fields})), 256) as digest")
    digests = source.select(range_start, digest, lit("source").alias("side")).union(
        target.select(range_start, digest, lit("target"))
    )
    aggregates = []
    for side in ("source", "target"):
        checksum_parts = (
            f"sum(if(side = '{side}', cast(conv(substr(digest, {start}, 15), 16, 10)"
            " as decimal(28, 0)), 0))"
            for start in (1, 16)
        )
        aggregates.append(expr(f"count_if(side = '{side}') as {side}_rows"))
        aggregates.append(
            expr(f"concat_ws('-', {', '.join(checksum_parts)}) as {side}_checksum")
        )
    ranges = digests.groupBy("range_start").agg(*aggregates)
    return ranges.withColumn("matches", expr("source_checksum = target_checksum"))
