"""Tests for merging change events into row state, checked against a sequential replay."""

from functools import reduce

import pytest

from lakemirror.model import (
    UPDATE_TIME_COLUMN,
    DeleteMode,
    KeyMode,
    StartMode,
    TargetSchema,
)
from lakemirror.operators.keys import target_events
from lakemirror.operators.routing import applied_ops
from lakemirror.operators.row_state import KEY, STATE, RowLayout, current_rows
from tests.builders import create, make_message_df, collect_sorted_rows, update
from tests.one_by_one import ITEM, expected_items, generate_random_log

_MODES = [
    (DeleteMode.IGNORE, False),
    (DeleteMode.APPLY, False),
    (DeleteMode.APPLY, True),
    (DeleteMode.FLAG, False),
]


def _events(spark, log, schema=ITEM, deletes=DeleteMode.IGNORE):
    ops = applied_ops(StartMode.INITIAL, deletes)
    return target_events(make_message_df(spark, log), schema, ops)


@pytest.mark.parametrize(("deletes", "whole_images"), _MODES)
def test_single_batch_merge_matches_sequential_replay(spark, deletes, whole_images):
    log = generate_random_log(seed=1)
    layout = RowLayout(ITEM, deletes, whole_images)
    result_df = current_rows(_events(spark, log, deletes=deletes), layout)
    assert collect_sorted_rows(result_df) == expected_items(log, deletes, whole_images)


@pytest.mark.parametrize(("deletes", "whole_images"), _MODES)
def test_incremental_merge_matches_sequential_replay(spark, deletes, whole_images):
    log = generate_random_log(seed=2)
    layout = RowLayout(ITEM, deletes, whole_images)
    batches = (
        layout.from_events(_events(spark, log[n::3], deletes=deletes)) for n in range(3)
    )
    state_df = reduce(lambda acc, batch: layout.fold(acc.union(batch)), batches)
    result_df = layout.current(state_df).drop(UPDATE_TIME_COLUMN, KEY, STATE)
    assert collect_sorted_rows(result_df) == expected_items(log, deletes, whole_images)


def test_value_key_mode_avoids_composite_key_collisions(spark):
    schema = TargetSchema.declare(
        ITEM.table, ["a", "b"], {"a": "string", "b": "string"}
    )
    keys = [("x|y", "z"), ("x", "y|z"), ("x\\", "y|z"), ("X", "y|z"), ("", "")]
    log = [create(pos, {"a": a, "b": b}) for pos, (a, b) in enumerate(keys)]
    layout = RowLayout(schema, keys=KeyMode.VALUE)
    assert collect_sorted_rows(
        current_rows(_events(spark, log, schema), layout)
    ) == sorted(keys)


def test_value_key_mode_normalizes_numeric_keys(spark):
    log = [create(1, {"id": 7, "name": "a"}), update(2, {"id": "007", "stock": 1})]
    layout = RowLayout(ITEM, keys=KeyMode.VALUE)
    assert collect_sorted_rows(current_rows(_events(spark, log), layout)) == [
        (7, "a", 1)
    ]


def test_out_of_range_value_overwrites_valid_value_with_null(spark):
    log = [create(1, {"id": 1, "stock": 5}), update(2, {"id": 1, "stock": 2**31})]
    assert collect_sorted_rows(current_rows(_events(spark, log), RowLayout(ITEM))) == [
        (1, None, None)
    ]
