"""Tests that chunked order-dependent operations match a single window partitioned by key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from lakemirror.frames import create_local_df
from lakemirror.operators.ordered import (
    Ordering,
    count_before,
    max_before,
    min_after,
    nth_in_order,
    with_previous,
    with_running_aggregates,
)
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            position,
            rng.choice([None, *range(50)]),
        )
        for position in range(500)
    ]
    return create_local_df(spark, data, "key string, place int, value int")


@pytest.fixture(params=[1, 16, 1000])
def ordering(request):
    return Ordering(["key"], ["place"], expr(f"place div {request.param}"))


def test_running_aggregates_match_window_functions(rows, ordering):
    value = col("value")
    key_window = Window.partitionBy("key").orderBy("place")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "*",
        count_if(value > 9).over(preceding_window),
        F.max(value).over(preceding_window),
        F.min(value).over(following_window),
    )
    chunked_df = with_running_aggregates(
        rows,
        ordering,
        large=count_before(value > 9),
        greatest=max_before(value),
        least=min_after(value),
    )
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(expected_df)


def test_with_previous_matches_lag(rows, ordering):
    expected_df = rows.select(
        "*", lag("value").over(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_sorted_rows(
        with_previous(rows, ordering, "previous", col("value"))
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("rank", [1, 150, 302])
def test_nth_in_order_with_skewed_values(spark, rank):
    rng = random.Random(2)
    data = [
        (rng.randrange(3), rng.randrange(10 ** rng.randrange(18))) for _ in range(300)
    ]
    data += [(0, -(2**63)), (2, 2**63 - 1)]
    df = create_local_df(spark, data, "batch int, id bigint")
    assert nth_in_order(df, ["batch", "id"], rank) == sorted(data)[rank - 1]
