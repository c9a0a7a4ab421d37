"""Tests for deriving target table definitions from the source catalog."""

import pytest
from pyspark.sql.functions import col, when

from lakemirror.frames import create_local_df
from lakemirror.model import TableName
from lakemirror.operators import catalog
from lakemirror.operators.routing import tables_to_df
from lakemirror.plans import events, monitoring
from lakemirror.plans.result_sql import load_result_statements
from lakemirror.sources.catalog import collect_listed_tables
from tests.builders import make_column_catalog, collect_sorted_rows
from tests.duck import assert_matches_sql

_TABLES = {
    "Shop.Item": "*Shop_ID int, note blob, *s`ku varchar(9)",
    "ops.trail": "line text",
}


def _make_tables_df(spark, *names):
    return tables_to_df(spark, [TableName.parse(name) for name in names])


def test_reports_primary_key_status(spark):
    tables_df = _make_tables_df(spark, "shop.item", "ops.trail", "ops.empty")
    assert collect_sorted_rows(
        catalog.primary_key_status(tables_df, make_column_catalog(spark, _TABLES))
    ) == [
        ("ops", "empty", 0, 0, None, "no_columns"),
        ("ops", "trail", 1, 0, None, "no_key"),
        ("shop", "item", 3, 2, "shop_id,s`ku", "ready"),
    ]


def test_create_statement_quotes_names_and_comments(spark):
    comment = when(col("column_name") == "note", "It's 100% a\\b")
    columns_df = make_column_catalog(spark, _TABLES).withColumn(
        "column_comment", comment
    )
    assert collect_sorted_rows(
        catalog.build_create_statements(columns_df), "drop_sql", "create_sql"
    ) == [
        (
            "DROP TABLE IF EXISTS test.shop_item",
            "CREATE TABLE IF NOT EXISTS test.shop_item (`shop_id` int COMMENT '',"
            r" `note` string COMMENT 'it\'s 100% a\\b', `s``ku` string COMMENT '',"
            " data_update_time string, PRIMARY KEY (`shop_id`,`s``ku`))"
            " PARTITION BY HASH(`shop_id`,`s``ku`) PARTITIONS 16",
        )
    ]


def test_detects_target_name_collisions(spark):
    tables_df = _make_tables_df(spark, "a_b.c", "a.b_c", "a.b")
    assert collect_sorted_rows(
        catalog.find_name_collisions(tables_df, [TableName("a", "b_c")])
    ) == [
        ("a", "b_c", "test.a_b_c", 2, True),
        ("a_b", "c", "test.a_b_c", 2, False),
    ]


def test_table_list_is_deduplicated_case_insensitively(spark):
    entries = [("PAY", "Txn"), ("pay", "txn"), ("crm", "members")]
    tables = collect_listed_tables(
        create_local_df(spark, entries, "db_name string, table_name string")
    )
    assert tables == [("crm", "members"), ("pay", "txn")]


def test_update_time_column_replaces_source_column_with_same_name(spark):
    columns_df = make_column_catalog(
        spark, {"a.b": "*id int, DATA_UPDATE_TIME int, x text"}
    )
    (schema,) = catalog.target_schemas(
        columns_df, [TableName("a", "b"), TableName("a", "absent")]
    )
    assert [column[:4] for column in schema.columns] == [
        ("id", "int", True, "about id"),
        ("x", "string", False, "about x"),
        ("data_update_time", "string", False, ""),
    ]


def test_duplicate_entries_do_not_count_towards_table_limit(spark):
    entries_df = spark.range(10_001).selectExpr(
        "'Shop' as db_name", "'item' as table_name"
    )
    assert collect_listed_tables(entries_df) == [TableName("shop", "item")]


@pytest.mark.parametrize(
    "plan",
    [
        events.quarantine_bad_messages,
        events.route_events_by_table,
        events.unrouted_tables,
        monitoring.sync_event_log_stream,
        monitoring.sync_positions,
        monitoring.silent_table_alerts,
        monitoring.hot_keys,
    ],
)
def test_reports_join_table_list_exceeding_collect_limit(
    spark, data_dir, monkeypatch, plan
):
    monkeypatch.setattr("lakemirror.sources.catalog.MAX_LISTED_TABLES", 3)
    assert_matches_sql(
        plan(spark, data_dir), load_result_statements()[plan.__name__], data_dir
    )
