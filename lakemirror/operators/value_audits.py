"""Data quality reports on change log values that a target would drop or store in an unexpected format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lpad,
    map_filter,
    when,
)

from lakemirror.functions.conversion import (
    MILLIS_PATTERN,
    TIME_COLUMN_KEYWORD,
    VALUE_COLUMNS,
    is_malformed_sql,
    is_unconvertible_sql,
    millis_to_datetime_sql,
)
from lakemirror.operators.catalog import COLUMN_KEY, map_column_types
from lakemirror.operators.cells import explode_image_cells, with_target_type
from lakemirror.operators.events import TABLE, deduplicate_events, log_order
from lakemirror.operators.lookup import join_lookup

_EPOCH_SECONDS_PATTERN = r"\A[0-9]{10}\z"


def time_forms(events: DataFrame) -> DataFrame:
    """Count each time column's values by format: epoch milliseconds, epoch seconds, null or other.

    Only milliseconds are converted to datetime strings, so a ``mixed`` column has multiple formats.
    """
    time_values = map_filter(
        "after", lambda name, _: name.contains(TIME_COLUMN_KEYWORD)
    )
    events_with_times = events.withColumn("times", time_values).where(
        "cardinality(times) > 0"
    )
    cells = deduplicate_events(events_with_times, "times").select(
        *TABLE, explode("times").alias("column_name", "text")
    )
    text = col("text")
    millis = when(text.rlike(MILLIS_PATTERN), text.try_cast("bigint"))
    counts = cells.groupBy(*COLUMN_KEY).agg(
        count_if(text.isNull()).alias("null_values"),
        count(millis).alias("millis_values"),
        count_if(text.rlike(_EPOCH_SECONDS_PATTERN)).alias("seconds_values"),
        count(text).alias("texts"),
        lpad(F.min(millis).cast("string"), 13, "0").alias("least"),
        lpad(F.max(millis).cast("string"), 13, "0").alias("greatest"),
    )
    return counts.selectExpr(
        *COLUMN_KEY,
        "null_values",
        "millis_values",
        "seconds_values",
        "texts - millis_values - seconds_values as other_values",
        f"{millis_to_datetime_sql('least')} as earliest",
        f"{millis_to_datetime_sql('greatest')} as latest",
        "millis_values > 0 and texts > millis_values as mixed",
    )


def conversion_failures(events: DataFrame, columns: DataFrame) -> DataFrame:
    """Report columns with values that are ``malformed`` or ``out_of_range`` for the target type."""
    writes = deduplicate_events(events.where("after is not null"), "after")
    cells = explode_image_cells(writes, *TABLE, "msg_id")
    non_string_columns = map_column_types(columns).where("target_type != 'string'")
    checked_cells = with_target_type(
        cells.where("text is not null"), non_string_columns
    ).select(
        *COLUMN_KEY,
        "target_type",
        "text",
        expr(is_unconvertible_sql("text", "target_type")).alias("unfit"),
    )
    is_unconvertible = col("unfit")
    is_malformed = expr(is_malformed_sql("text", "target_type"))
    is_integer = col("target_type").isin(*VALUE_COLUMNS["long_value"])
    return (
        checked_cells.groupBy(*COLUMN_KEY, "target_type")
        .agg(
            count("*").alias("checked"),
            count_if(is_unconvertible & is_malformed).alias("malformed"),
            count_if(is_unconvertible & is_integer & ~is_malformed).alias(
                "out_of_range"
            ),
        )
        .where("malformed + out_of_range > 0")
    )


def unknown_columns(
    events: DataFrame, columns: DataFrame, added_columns: DataFrame
) -> DataFrame:
    """Report columns that appear in events but not in the catalog or ``added_columns``."""
    known_columns = columns.groupBy(*TABLE).agg(
        collect_list("column_name").alias("known")
    )
    # Most events contain only catalog columns, so filter them out before the shuffle.
    events_with_extra_columns = (
        join_lookup(events, known_columns, TABLE)
        .withColumn(
            "extra",
            expr("map_filter(after, (name, _) -> !array_contains(known, name))"),
        )
        .where("cardinality(extra) > 0")
    )
    return (
        deduplicate_events(events_with_extra_columns, "extra")
        .select(
            *TABLE,
            log_order().alias("at"),
            explode("extra").alias("column_name", "text"),
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            count("*").alias("event_count"),
            count("text").alias("values_lost"),
            F.min("at")["msg_id"].alias("first_msg_id"),
        )
        .join(added_columns, list(COLUMN_KEY), "left_anti")
    )
