"""Tests that streaming the sample log in shuffled micro-batches matches the full-log results."""

import random

import pyarrow.parquet as pq
import pytest

from lakemirror.frames import union_all
from lakemirror.jobs.sync import sync_tables
from lakemirror.jobs.sync_reports import loss_report
from lakemirror.operators.events import POSITION_COLUMNS, TABLE
from lakemirror.plans.inputs import DEFAULT_UPDATE_TIME, InputTables
from lakemirror.plans.result_sql import load_result_statements
from lakemirror.sinks.target import CELL_SCHEMA
from lakemirror.sources.change_log import stream_messages
from lakemirror.streaming.database_sync import DatabaseMirror
from lakemirror.streaming.log_intake import DistinctLog
from tests.duck import assert_matches_sql

# Enough batches for the tables to compact their initial segments and then append one more.
_NUM_BATCHES = 5
_STATEMENTS = load_result_statements()


@pytest.fixture
def inputs(spark, data_dir):
    return InputTables(spark, data_dir)


@pytest.fixture
def stream(spark, inputs, tmp_path):
    log = pq.read_table(inputs.path("change_log"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shuffled_indices = random.Random(1).sample(range(len(log)), len(log))
    for i in range(_NUM_BATCHES):
        pq.write_table(
            log.take(shuffled_indices[i::_NUM_BATCHES]), landing_dir / f"{i}.parquet"
        )
    return stream_messages(spark, str(landing_dir), files_per_batch=1)


def test_table_sync_matches_reference_sql(spark, inputs, stream, warehouse, run):
    columns = inputs.existing_columns()
    tables = inputs.to_sync()
    targets = sync_tables(
        stream, columns, tables, warehouse, run, stamp=DEFAULT_UPDATE_TIME
    )
    cells_df = union_all(
        spark, (target.cells() for target in targets.values()), CELL_SCHEMA
    )
    assert_matches_sql(cells_df, _STATEMENTS["sync_all_tables_stream"], inputs.data_dir)
    losses_df = loss_report(warehouse, targets)
    assert_matches_sql(
        losses_df, _STATEMENTS["sync_loss_report_stream"], inputs.data_dir
    )


def test_database_sync_matches_reference_sql(spark, inputs, stream, run, tmp_path):
    mirror = DatabaseMirror(spark, str(tmp_path / "mirror"))
    mirror.start(inputs.existing_columns())
    run.for_each_batch(stream, mirror.apply)
    assert_matches_sql(
        mirror.cells(), _STATEMENTS["sync_whole_databases_stream"], inputs.data_dir
    )


def test_log_deduplication_matches_reference_sql(spark, inputs, stream, run, tmp_path):
    log = DistinctLog(spark, str(tmp_path / "log"))
    log.follow(stream, run)
    deliveries_df = log.deliveries()
    assert log.read().count() == deliveries_df.count()
    actual_df = deliveries_df.select(
        "msg_id", *TABLE, "op", *POSITION_COLUMNS, "deliveries", "first_received"
    )
    assert_matches_sql(
        actual_df, _STATEMENTS["drop_redelivered_stream"], inputs.data_dir
    )
