"""Tests for the shared working directory and concurrent step execution."""

from pathlib import Path
from threading import Event as Signal
from types import SimpleNamespace

import pytest

from lakemirror.frames import side_by_side
from lakemirror.session import (
    SHARED_FOLDER_SETTING,
    checkpoint_df,
    new_work_folder,
    shared_folder,
)


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(folder.glob("*/rdd-*"))

    assert checkpoint_df(spark.range(3)).count() == 3
    assert len(set(folder.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(new_work_folder(spark, "report")).parent == folder


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_step_signals_other_steps_to_stop(spark):
    stop_event, wait_results = Signal(), []
    with pytest.raises(ZeroDivisionError), side_by_side(
        spark, on_error=stop_event.set
    ) as submit:
        submit(lambda: wait_results.append(stop_event.wait(timeout=60)))
        submit(lambda: 1 / 0)
    assert wait_results == [True]
