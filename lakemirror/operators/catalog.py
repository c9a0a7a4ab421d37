"""Derive target table definitions from the source catalog.

``tables`` and ``columns`` are the two catalog DataFrames with case-normalised names, as returned
by :mod:`lakemirror.sources.catalog`. All per-table collections here are bounded by MySQL's limit
on the number of columns per table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    format_string,
    inline,
    struct,
)

from lakemirror.frames import collect_bounded
from lakemirror.functions.names import target_name
from lakemirror.functions.type_maps import (
    add_column_type_sql,
    create_table_type_sql,
    is_unmapped_sql,
    logical_type_sql,
)
from lakemirror.model import (
    HASH_PARTITIONS,
    MAX_COLUMNS,
    UPDATE_TIME_COLUMN,
    TARGET_DATABASE,
    TableName,
    TargetColumn,
    TargetSchema,
)
from lakemirror.operators.events import TABLE
from lakemirror.operators.routing import Tables, is_listed

COLUMN_KEY = (*TABLE, "column_name")
_IS_PRIMARY_KEY = "column_key = 'PRI'"
_QUOTED_NAME = "concat('`', replace(column_name, '`', '``'), '`')"
_TARGET_COMMENT = "lower(coalesce(column_comment, ''))"


def existing_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the columns whose table exists in the catalog."""
    return columns.join(tables, list(TABLE), "left_semi")


def map_column_types(columns: DataFrame) -> DataFrame:
    """Map each column to the type, key flag and comment used when creating its target."""
    return columns.selectExpr(
        *COLUMN_KEY,
        "ordinal_position",
        f"{create_table_type_sql('data_type')} as target_type",
        f"{is_unmapped_sql('data_type')} as unmapped",
        f"{_IS_PRIMARY_KEY} as is_key",
        "column_comment",
    )


def compare_type_mappings(columns: DataFrame) -> DataFrame:
    """Compare each column's target type under the ADD COLUMN and CREATE TABLE mappings."""
    return columns.selectExpr(
        *COLUMN_KEY,
        f"{logical_type_sql('column_type')} as logical_type",
        f"{add_column_type_sql('column_type')} as added_type",
        f"{create_table_type_sql('data_type')} as created_type",
    ).selectExpr("*", "added_type != created_type as differs")


def primary_keys(columns: DataFrame) -> DataFrame:
    """Return a ``key_columns`` array for each table that has a primary key."""
    key_columns = expr(f"{_collect_by_ordinal_sql('column_name')} as key_columns")
    return columns.where(_IS_PRIMARY_KEY).groupBy(*TABLE).agg(key_columns)


def primary_key_status(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each table's primary key and sync status: ``ready``, ``no_key`` or ``no_columns``."""
    per_table = columns.groupBy(*TABLE).agg(
        expr("count(*) as column_count"),
        expr(f"{_key_names_sql('column_name')} as key"),
    )
    return tables.join(per_table, list(TABLE), "left").selectExpr(
        *TABLE,
        "int(coalesce(column_count, 0)) as column_count",
        "coalesce(array_size(key), 0) as key_count",
        "if(array_size(key) > 0, array_join(key, ','), null) as key_columns",
        "case when key is null then 'no_columns' when array_size(key) = 0 then 'no_key'"
        " else 'ready' end as status",
    )


def build_create_statements(
    columns: DataFrame, database: str = TARGET_DATABASE
) -> DataFrame:
    """Build SQL warehouse DROP and CREATE TABLE statements for each keyed table's target."""
    escaped_comment = rf"""regexp_replace({_TARGET_COMMENT}, r"[\\']", r"\\$0")"""
    format_args = ", ".join(
        [_QUOTED_NAME, create_table_type_sql("data_type"), escaped_comment]
    )
    definition = f"""format_string("%s %s COMMENT '%s'", {format_args})"""
    per_table = columns.groupBy(*TABLE).agg(
        expr(f"array_join({_collect_by_ordinal_sql(definition)}, ', ') as definitions"),
        expr(f"array_join({_key_names_sql(_QUOTED_NAME)}, ',') as key"),
    )
    create_template = (
        f"CREATE TABLE IF NOT EXISTS %1$s (%2$s, {UPDATE_TIME_COLUMN} string, PRIMARY KEY (%3$s))"
        f" PARTITION BY HASH(%3$s) PARTITIONS {HASH_PARTITIONS}"
    )
    target = target_name(database)
    return per_table.where("key != ''").select(
        *TABLE,
        format_string("DROP TABLE IF EXISTS %s", target).alias("drop_sql"),
        format_string(create_template, target, "definitions", "key").alias(
            "create_sql"
        ),
    )


def build_alter_statements(
    evolved: DataFrame, database: str = TARGET_DATABASE
) -> DataFrame:
    """Build each target's SQL warehouse ALTER TABLE statement for its added ``evolved_columns``."""
    definition = f"struct(ordinal, concat_ws(' ', {_QUOTED_NAME}, target_type) as text)"
    definitions = expr(f"array_join(sort_array(collect_list({definition})).text, ', ')")
    alter = format_string(
        "ALTER TABLE %s ADD COLUMNS (%s)", target_name(database), definitions
    )
    return (
        evolved.where("origin = 'added'")
        .groupBy(*TABLE)
        .agg(count("*").alias("added_columns"), alter.alias("alter_sql"))
    )


def find_name_collisions(tables: DataFrame, configured_tables: Tables) -> DataFrame:
    """Find tables that map to the same target name, such as ``a_b.c`` and ``a.b_c``."""
    # The collected list is bounded by the number of underscores in the target name.
    by_name = tables.groupBy(target_name().alias("target_name")).agg(
        collect_list(struct(*TABLE)).alias("owners"), count("*").alias("sharing")
    )
    collisions = by_name.where("sharing > 1").select(
        inline("owners"), "target_name", "sharing"
    )
    return collisions.withColumn("listed", is_listed(configured_tables))


def target_schemas(
    columns: DataFrame, tables: Collection[TableName]
) -> list[TargetSchema]:
    """Return a schema for each of ``tables`` that has catalog columns, even if it has no key."""
    mapped = map_column_types(columns.where(is_listed(tables))).selectExpr(
        *TABLE,
        "ordinal_position",
        "column_name",
        "target_type",
        "is_key",
        _TARGET_COMMENT,
    )
    rows = collect_bounded(
        mapped, len(tables) * MAX_COLUMNS, "columns in the listed tables"
    )
    by_table = defaultdict(list)
    for db, tbl, _, *fields in sorted(rows):
        by_table[TableName(db, tbl)].append(TargetColumn(*fields))
    return [
        TargetSchema(table, tuple(table_columns))
        for table, table_columns in by_table.items()
    ]


def _key_names_sql(name_sql: str) -> str:
    return _collect_by_ordinal_sql(name_sql, _IS_PRIMARY_KEY)


def _collect_by_ordinal_sql(value_sql: str, condition: str = "true") -> str:
    """Build SQL that collects ``value_sql`` into an array sorted by ascending ordinal position."""
    entry = f"if({condition}, struct(ordinal_position, {value_sql} as value), null)"
    return f"sort_array(collect_list({entry})).value"
