"""Shared fixtures, including the Spark session and sample data directories."""

import os
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakemirror.session import build_session
from lakemirror.sinks.warehouse import Warehouse
from lakemirror.streaming.runner import StreamRunner
from tests.builders import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.driver.memory": "6g",
        # Use a zone with daylight saving time to check that no result depends on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lakemirror-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_tables: Path) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(params=["sf0.01", "odd"])
def each_sample(request: pytest.FixtureRequest, sample_tables: Path) -> str:
    """Parametrize over the standard sample and a copy with nulls and duplicate rows and keys."""
    if not (sample_tables / request.param).exists():
        pytest.skip(f"the sample tables have no folder {request.param}")
    return str(sample_tables / request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def run(tmp_path: Path) -> StreamRunner:
    """Return a stream runner that stops at the end of its input and never restarts."""
    return StreamRunner(str(tmp_path / "checkpoint"), max_restarts=0)


@pytest.fixture
def crashing_run(tmp_path: Path) -> StreamRunner:
    """Return a stream runner that fails once after processing each batch, forcing a replay."""

    class CrashingStreamRunner(StreamRunner):
        def for_each_batch(self, stream_df, handler, output_mode="append"):
            crashed_batches = set()

            def handle_and_crash(batch_df, batch):
                handler(batch_df, batch)
                if batch not in crashed_batches:
                    crashed_batches.add(batch)
                    raise InterruptedError("lost between the write and the checkpoint")

            super().for_each_batch(stream_df, handle_and_crash, output_mode)

    return CrashingStreamRunner(
        str(tmp_path / "checkpoint"), restart_delay=timedelta(0)
    )
