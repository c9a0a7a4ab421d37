"""Join sparse findings back to their documents without shuffling all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lakemirror.operators.key_filter import MAYBE, SURELY_NOT, filter_by_keys
from lakemirror.operators.lookup import LookupTable


def join_findings(
    texts: DataFrame, findings: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join ``texts`` to a materialized ``findings`` table that has one row per ``key``.

    A small findings table is broadcast. Otherwise the texts are scanned twice: rows ruled out by a
    bitmap of the join keys bypass the join, and only the remaining candidates are shuffled.
    """
    lookup = LookupTable(findings)
    if lookup.is_small:
        return lookup.join(texts, [key], "left")
    candidates, unmatched = (
        filter_by_keys(texts, findings, [key], how) for how in (MAYBE, SURELY_NOT)
    )
    joined = lookup.join(candidates, [key], "left", salt_by)
    return joined.unionByName(unmatched, allowMissingColumns=True)
