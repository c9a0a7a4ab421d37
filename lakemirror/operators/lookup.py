"""Join events with table metadata, handling the skew caused by a few high-volume tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

BROADCAST_BYTES_SETTING = "spark.lakemirror.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_SALT_BUCKETS = 16


class LookupTable:
    """Lookup data to join with events. It grows with the catalog, so its size is measured first.

    A small lookup is broadcast. Otherwise each table's events are salted by ``salt_by``. Salting
    also means no downstream step depends on either side's shuffle partitioning, which lets
    adaptive query execution split any partitions that are still skewed.
    """

    def __init__(self, lookup: DataFrame) -> None:
        self._facts = lookup
        self.is_small = _fits_broadcast(lookup)

    def join(
        self,
        events: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        salt_by: str | Column = "msg_id",
    ) -> DataFrame:
        """Join ``events`` to the lookup with an ``inner``, ``left`` or ``left_semi`` join."""
        if self.is_small:
            return events.join(broadcast(self._facts), list(on), how)
        salted = events.withColumn("_salt", pmod(F.hash(salt_by), lit(_SALT_BUCKETS)))
        replicated = self._facts.selectExpr(
            "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) as _salt"
        )
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_lookup(
    events: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str | Column = "msg_id",
) -> DataFrame:
    """Join ``events`` to a lookup that is only used once. See :meth:`LookupTable.join`."""
    return LookupTable(lookup).join(events, on, how, salt_by)


def _fits_broadcast(lookup: DataFrame) -> bool:
    max_bytes = lookup.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= int(max_bytes)
