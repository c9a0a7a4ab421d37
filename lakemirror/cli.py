"""The command line: ``python -m lakemirror SETTINGS COMMAND``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from lakemirror.jobs.log_reports import REPORT_NAMES
from lakemirror.jobs.sync import LoadReport
from lakemirror.jobs.validation import has_drift
from lakemirror.mirror import LATEST, Mirror
from lakemirror.model import LOG_START, Position, StartMode, TableName
from lakemirror.session import build_session
from lakemirror.settings import Settings

_EXIT_CHECK_FAILED = 1


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and print its outcome as JSON.

    The status is 1 after a load that is incomplete and after a validation that finds drift.
    """
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    try:
        settings = Settings.load(options.pop("settings"))
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakemirror").setLevel(logging.INFO)

    job = options.pop("job")
    spark = SparkSession.getActiveSession() or build_session()
    outcome = job(Mirror(spark, settings), **options)
    if outcome is not None:
        print(json.dumps(_to_jsonable(outcome)))
    is_incomplete = isinstance(outcome, LoadReport) and not outcome.complete
    return (
        _EXIT_CHECK_FAILED
        if is_incomplete or (job is Mirror.validate and has_drift(outcome))
        else 0
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakemirror", description="Mirror MySQL tables in a lake."
    )
    parser.add_argument("settings", type=Path, help="the TOML settings file")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable[..., object]) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        purpose = job.__doc__.replace("``", "")
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(job=job)
        return command

    def add_for_table(job: Callable[..., object]) -> argparse.ArgumentParser:
        command = add(job)
        command.add_argument("table", type=TableName.parse, help="database.table")
        return command

    def add_stream(job: Callable[..., object]) -> argparse.ArgumentParser:
        command = add(job)
        command.add_argument(
            "--once", action="store_true", help="stop at the end of the log"
        )
        return command

    add(Mirror.create_targets).add_argument(
        "--drop", action="store_true", help="empty the targets that exist"
    )
    add_for_table(Mirror.load)
    add_for_table(Mirror.copy).add_argument(
        "--hand-over", type=Position.parse, default=LOG_START, metavar="FILE:POS:ROW"
    )
    sync = add_stream(Mirror.sync_tables)
    sync.add_argument(
        "--mode", type=StartMode, choices=StartMode, default=StartMode.INCREMENTAL
    )
    sync.add_argument(
        "--start", type=_start, default=LOG_START, metavar=f"{LATEST}|FILE:POS:ROW"
    )
    sync.add_argument(
        "--newcomers", type=TableName.parse, nargs="+", default=(), metavar="TABLE"
    )
    add_stream(Mirror.sync_databases)
    add_stream(Mirror.sync_exactly)
    add_stream(Mirror.monitor)
    add(Mirror.report).add_argument("name", choices=REPORT_NAMES)
    add_for_table(Mirror.validate)
    add_for_table(Mirror.repair)
    add_for_table(Mirror.widen)
    add_for_table(Mirror.compact).add_argument("--keep-versions", type=int, default=30)
    return parser


def _start(text: str) -> Position | str:
    return text if text == LATEST else Position.parse(text)


def _to_jsonable(outcome: object) -> object:
    if isinstance(outcome, LoadReport):
        return outcome._asdict() | {"complete": outcome.complete}
    if isinstance(outcome, dict):
        return {str(key): value for key, value in outcome.items()}
    return outcome
