"""Parse free-form start and end date columns and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when

from lakemirror.functions import date_text
from lakemirror.sinks.versioned import VersionedTable

CLEAN, QUARANTINE = "clean", "quarantine"
DATE_FORMATS = (
    date_text.COMPACT_DATE_FORMAT,
    date_text.COMPACT_DATETIME_FORMAT,
    date_text.SLASH_DATE_FORMAT,
    date_text.ISO_DATE_FORMAT,
    date_text.HOUR_FORMAT,
    date_text.MINUTE_FORMAT,
    date_text.SECOND_FORMAT,
    date_text.ZERO_FRACTION_FORMAT,
)


def with_date_range(
    df: DataFrame, start_col: str, end_col: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add ``start_at``, ``end_at`` and an ``outcome``: missing, unparsable, reversed or ok."""
    raw_cols = {"start_at": F.col(start_col), "end_at": F.col(end_col)}
    outcome = (
        when(
            date_text.is_missing(F.col(start_col))
            | date_text.is_missing(F.col(end_col)),
            "missing",
        )
        .when(isnull("start_at") | isnull("end_at"), "unparsable")
        .when(F.col("end_at") < F.col("start_at"), "reversed")
        .otherwise("ok")
    )
    parsed_cols = {
        name: date_text.parse_any(col, formats) for name, col in raw_cols.items()
    }
    return df.withColumns(parsed_cols).withColumn("outcome", outcome)


def clean_dates(
    df: DataFrame, start_col: str, end_col: str, location: str
) -> VersionedTable:
    """Write rows to the ``clean`` and ``quarantine`` partitions in a single pass and commit."""
    partition_expr = f"if(outcome = 'ok', '{CLEAN}', '{QUARANTINE}')"
    table = VersionedTable(df.sparkSession, location, partition_expr)
    table.overwrite(with_date_range(df, start_col, end_col))
    return table
