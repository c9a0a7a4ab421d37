"""Tests that plans with approximate or implementation-defined results stay within tolerance."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from lakemirror.plans import monitoring, validation
from lakemirror.plans.result_sql import resolve_statement
from tests.duck import connect


def _query_exact_results(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(resolve_statement(statement)).fetchall()


def test_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = _query_exact_results(
        data_dir,
        """-- uses: listed_changes
        select db, tbl, epoch_ms(commit_ms)::date, list(lag_ms order by lag_ms)
        from listed_changes group by all""",
    )
    lags_by_group = {tuple(key): lags for *key, lags in groups}
    result = monitoring.lag_percentiles(spark, data_dir).collect()

    assert sorted(row[:3] for row in result) == sorted(lags_by_group)
    for row in result:
        lags = lags_by_group[row[:3]]
        assert (row.messages, row.max_ms) == (len(lags), lags[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, lag in {
            0.5: row.p50_ms,
            0.95: row.p95_ms,
            0.99: row.p99_ms,
        }.items():
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= len(lags) / 200 + 1
            )


def test_changed_key_estimates_are_within_five_percent(spark, data_dir):
    daily_keys = _query_exact_results(
        data_dir,
        """-- uses: listed_changes
        select db, tbl, epoch_ms(commit_ms)::date as day, list(msg_key)
        from listed_changes where msg_key is not null group by all order by db, tbl, day""",
    )
    result = sorted(monitoring.changed_keys_estimate(spark, data_dir).collect())

    seen_keys = defaultdict(set)
    for (db, tbl, day, keys), row in zip(daily_keys, result, strict=True):
        seen_keys[db, tbl].update(keys)
        assert row[:4] == (db, tbl, day, len(keys))
        assert row.keys_that_day == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert row.keys_so_far == pytest.approx(
            len(seen_keys[db, tbl]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_baseline_outperforms_mean_on_holdout_days(spark, sample_tables, scale):
    data_dir = str(sample_tables / scale)
    holdout_start = datetime(2024, 1, 5)
    hourly_counts = _query_exact_results(
        data_dir,
        """-- uses: listed_changes, first_copies
        select db, tbl, date_trunc('hour', epoch_ms(commit_ms)) as hour, count(*)
        from listed_changes join first_copies using (msg_id)
        where hour >= '2023-12-25' group by all""",
    )
    actual_counts = Counter({tuple(key): count for *key, count in hourly_counts})
    training_means = Counter()
    for db, tbl, hour, count in hourly_counts:
        if hour < holdout_start:
            training_means[db, tbl] += count / (11 * 24)
    result = monitoring.volume_baseline_alerts(spark, data_dir).collect()

    assert Counter(row[:2] for row in result) == dict.fromkeys(training_means, 72)
    for row in result:
        assert row.actual == actual_counts[row[:3]]
        margin = 3 + row.expected / 2 + 4 * math.sqrt(row.expected)
        assert row.alert == (abs(row.actual - row.expected) > margin)
    total_error = sum(abs(row.actual - row.expected) for row in result)
    assert total_error <= 0.9 * sum(
        abs(row.actual - training_means[row[:2]]) for row in result
    )


def test_key_ranges_are_balanced_and_cover_all_rows(spark, data_dir):
    keys = [
        key
        for (key,) in _query_exact_results(
            data_dir, "select txn_id from txn_source order by 1"
        )
    ]
    ranges = sorted(validation.snapshot_key_ranges(spark, data_dir).collect())

    assert [row.range_no for row in ranges] == list(range(1, 17))
    offset = 0
    for row in ranges:
        assert (row.first_key, row.last_key) == (
            keys[offset],
            keys[offset + row.row_count - 1],
        )
        assert abs(row.row_count - len(keys) / 16) <= len(keys) / 100 + 1
        offset += row.row_count
    assert offset == len(keys)


def test_range_checksums_differ_exactly_when_rows_differ(spark, data_dir):
    expected = _query_exact_results(
        data_dir,
        """-- uses: source_txn
        select txn_id - (txn_id % 200 + 200) % 200, count(s.txn_id), count(r.txn_id),
            bool_and(s is not distinct from r)
        from source_txn s
        full join (select * exclude (data_update_time) from txn_replica) r using (txn_id)
        group by all""",
    )
    ranges = validation.reconcile_key_ranges(spark, data_dir).collect()

    assert sorted((*row[:3], row.matches) for row in ranges) == sorted(expected)
    assert all(
        row.matches == (row.source_checksum == row.replica_checksum) for row in ranges
    )
