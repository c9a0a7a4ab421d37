"""Tests for the Spark physical plan properties required to run at scale."""

import re

import pytest

from lakemirror.frames import collect_bounded
from lakemirror.jobs.sync import create_standalone_sync
from lakemirror.operators.events import ALL_OPS
from lakemirror.operators.keys import keyed_events
from lakemirror.operators.lookup import BROADCAST_BYTES_SETTING
from lakemirror.operators.skew import join_skewed
from lakemirror.plans import dates, events, monitoring, rows, validation
from tests.builders import (
    make_column_catalog,
    create,
    make_message_df,
    collect_sorted_rows,
)
from tests.explain import get_query_plan
from tests.one_by_one import ITEM, ITEM_CATALOG, generate_random_log


@pytest.mark.parametrize(
    "plan",
    [
        events.parse_change_events,
        events.dispatch_operations,
        events.cast_to_target_types,
        rows.latest_change_per_key,
        rows.sparse_upsert,
        rows.row_version_history,
        rows.restore_to_point_in_time,
        rows.changed_columns_audit,
        validation.lost_change_detection,
        validation.conversion_failure_report,
        validation.time_column_audit,
        monitoring.out_of_order_events,
        monitoring.hot_keys,
    ],
)
def test_log_is_read_and_parsed_once_without_python_udfs(spark, data_dir, plan):
    query_plan = get_query_plan(plan(spark, data_dir))
    assert query_plan.count("from_json") == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", query_plan
    )


def test_changes_are_partially_aggregated_by_key_before_shuffle(spark, data_dir):
    query_plan = get_query_plan(rows.sparse_upsert(spark, data_dir))
    assert query_plan.index("Exchange hashpartitioning(__key") < query_plan.index(
        "partial_max"
    )


def test_volume_baseline_windows_are_partitioned_by_table(spark, data_dir):
    query_plan = get_query_plan(monitoring.volume_baseline_alerts(spark, data_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", query_plan)
    assert windows and all("tbl#" in window for window in windows)
    assert not re.search(
        "from_json|Python|Pandas|Cartesian|NestedLoop|SinglePartition", query_plan
    )


def test_unlisted_table_payloads_are_filtered_before_parsing(spark, data_dir):
    assert re.search(
        r'RLIKE\(payload#\d+, "table"',
        get_query_plan(monitoring.hot_keys(spark, data_dir)),
    )


def test_top_keys_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(monitoring.hot_keys(spark, data_dir)),
    )


def test_scan_prunes_unused_columns(spark, data_dir):
    query_plan = get_query_plan(dates.date_shift(spark, data_dir))
    assert "ReadSchema: struct<voucher_id:bigint,issued_at:timestamp_ntz>" in query_plan


def test_target_read_merges_only_selected_columns(spark, warehouse):
    sync = create_standalone_sync(warehouse, [ITEM])
    for pos in (1, 2):
        sync.apply(make_message_df(spark, [create(pos, {"id": 1, "stock": pos})]))
    query_plan = get_query_plan(warehouse.target(ITEM.table).read().select("stock"))
    assert "partial_max" in query_plan
    assert "name#" not in query_plan


def test_large_catalog_uses_salted_join_instead_of_broadcast(spark):
    def build_keyed_events(session):
        messages_df = make_message_df(
            session, [*generate_random_log(seed=1), create(1, {"id": 1}, table="a.b")]
        )
        events_df = keyed_events(
            messages_df, make_column_catalog(session, ITEM_CATALOG), ALL_OPS
        )
        return events_df.select("msg_id", "row_key")

    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(BROADCAST_BYTES_SETTING, "0")
    broadcast_df = build_keyed_events(spark)
    salted_df = build_keyed_events(no_broadcast_session)

    assert "Broadcast" in get_query_plan(broadcast_df)
    assert "Broadcast" not in get_query_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(broadcast_df)


def test_skewed_join_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    lookup_df = session.range(100).selectExpr("id as key", "-id as value")
    joined_df = join_skewed(skewed_df, lookup_df, "key", "id", "left")

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    hot_key_partitions_df = joined_df.selectExpr(
        "key", "spark_partition_id() as task"
    ).where("key = 0")
    assert hot_key_partitions_df.distinct().count() > 3


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
