"""Salted join for two large tables with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

# Any key outside the top N accounts for at most 1/N of the rows.
_MAX_HOT_KEYS = 100_000
_ROWS_PER_SALT = 200


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table of any size that has one row per ``join_key``.

    Hot keys are salted using the SQL expression ``salt_by``, and only those keys are replicated
    in the lookup. If the lookup already has the row count per key, pass that column's name as
    ``counted_in`` to avoid recomputing it.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if counted_in:
        key_counts = lookup.select(join_key, col(counted_in).alias("count"))
    else:
        key_counts = df.groupBy(join_key).count()
    hot_keys = broadcast(
        key_counts.where(f"count > {_ROWS_PER_SALT}")
        .orderBy(desc("count"), join_key)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            join_key,
            f"int(least(ceil(count / {_ROWS_PER_SALT}), {num_partitions})) as _salts",
        )
    )
    salt = f"pmod(hash({salt_by}), coalesce(_salts, 1)) as _salt"
    all_salts = "explode(sequence(0, coalesce(_salts, 1) - 1)) as _salt"
    salted = df.join(hot_keys, join_key, "left").selectExpr("* except (_salts)", salt)
    replicated = lookup.join(hot_keys, join_key, "left").selectExpr(
        "* except (_salts)", all_salts
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")
