"""Check that each predefined plan with a reference SQL query matches that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakemirror.plans import (
    dates,
    events,
    keyed_tables,
    monitoring,
    rows,
    schemas,
    sync,
    validation,
)
from lakemirror.plans.result_sql import load_result_statements
from tests.duck import assert_matches_sql

_MODULES = (dates, events, keyed_tables, monitoring, rows, schemas, sync, validation)
_STATEMENTS = load_result_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables):
    """Run the selected comparisons four at a time, since a single one leaves most cores idle."""

    def compare(name, data_dir):
        (plan,) = (
            getattr(module, name) for module in _MODULES if hasattr(module, name)
        )
        assert_matches_sql(plan(spark, data_dir), _STATEMENTS[name], data_dir)

    tests = (test for test in request.session.items if test.module is request.module)
    selected_params = (test.callspec.params for test in tests)
    cases = [
        (case["name"], str(sample_tables / case["each_sample"]))
        for case in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", _STATEMENTS)
def test_result_matches_reference_sql(comparisons, each_sample, name):
    comparisons[name, each_sample].result()
