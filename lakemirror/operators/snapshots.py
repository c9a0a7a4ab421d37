"""Profile source table snapshots, split them into key ranges and convert them to target types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    convert_timezone,
    count,
    expr,
    lit,
    min_by,
    translate,
    unix_date,
    unix_millis,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    TimestampNTZType,
    TimestampType,
)

from lakemirror.functions.date_math import from_millis
from lakemirror.functions.date_text import SECOND_FORMAT, format_timestamp
from lakemirror.functions.sql_text import identifier
from lakemirror.functions.type_maps import snapshot_type
from lakemirror.model import DEFAULT_ZONE, TableName, TargetSchema

# At this KLL sketch size, a boundary's rank error is well under 0.1% of the rows.
_SKETCH_SIZE = 16384


def snapshot_schema(
    df: DataFrame,
    table: TableName,
    key: Sequence[str],
    overrides: Mapping[str, str] | None = None,
) -> TargetSchema:
    """Infer a target schema from a source table, with optional per-column type ``overrides``."""
    inferred_types = {
        field.name.lower(): snapshot_type(field.dataType) for field in df.schema
    }
    return TargetSchema.declare(table, key, {**inferred_types, **(overrides or {})})


def convert_to_target_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the :func:`target_columns` of a source table."""
    return df.select(*target_columns(df, types))


def target_columns(
    df: DataFrame, types: Mapping[str, str], zone: str = DEFAULT_ZONE
) -> list[Column]:
    """Return the source columns listed in ``types``, converted to those target types.

    Values match those derived from the log: out-of-range numbers become null, timestamps become
    second-precision strings in ``zone``, dates become epoch days and binary becomes Base64.
    """
    fields = {field.name.lower(): field for field in df.schema}
    return [
        _convert_value(col(identifier(fields[name].name)), fields[name].dataType, zone)
        .try_cast(target_type)
        .alias(name)
        for name, target_type in types.items()
        if name in fields
    ]


def probe(df: DataFrame, key: str, sample_columns: Sequence[str]) -> DataFrame:
    """Return one row with the row count, key bounds and ``sample_columns`` at the lowest key."""
    return df.agg(
        count("*").alias("source_rows"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        *(min_by(name, key).alias(f"first_{name}") for name in sample_columns),
    )


def range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return inclusive upper bounds for key ranges of similar row count, even with skewed keys.

    The KLL sketch preserves 64-bit keys; ``percentile_approx`` uses doubles and loses precision.
    """
    fractions = ", ".join(f"{i / num_ranges}d" for i in range(1, num_ranges + 1))
    sketch_df = df.selectExpr(
        f"count({identifier(key)}) as keys",
        f"kll_sketch_agg_bigint(bigint({identifier(key)}), {_SKETCH_SIZE}) as sketch",
    )
    quantiles = f"if(keys > 0, kll_sketch_get_quantile_bigint(sketch, array({fractions})), array())"
    return sorted(set(sketch_df.selectExpr(quantiles).first()[0]))


def key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return the exact bounds and row count of each range from :func:`range_boundaries`."""
    bound_checks = [
        f"int({identifier(key)} > {bound})"
        for bound in range_boundaries(df, key, num_ranges)
    ]
    return (
        df.withColumn("range_no", expr(" + ".join(["1", *bound_checks[:-1]])))
        .groupBy("range_no")
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            count("*").alias("row_count"),
        )
    )


def _convert_value(value: Column, source_type: DataType, zone: str) -> Column:
    match source_type:
        case TimestampType():
            return _convert_value(
                from_millis(unix_millis(value)), TimestampNTZType(), zone
            )
        case TimestampNTZType() if zone != DEFAULT_ZONE:
            return format_timestamp(
                convert_timezone(lit(DEFAULT_ZONE), lit(zone), value), SECOND_FORMAT
            )
        case TimestampNTZType():
            return format_timestamp(value, SECOND_FORMAT)
        case DateType():
            return unix_date(value)
        case BinaryType():
            return translate(base64(value), "\r\n", "")
        case _:
            return value
