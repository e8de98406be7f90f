"""Run every job and, where reference SQL exists, check that the result matches DuckDB's."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from loanloom.cli import get_available_jobs
from tests.comparing import assert_matches_sql
from tests.conftest import CLUSTER_LIKE_CONF

STATEMENTS = {
    name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in get_available_jobs().items()
}

# Maps each dataset fixture name to the Spark configuration that its jobs run with.
CASES = {"small_dir": {}, "odd_dir": CLUSTER_LIKE_CONF, "empty_dir": {}}


def compare(spark, settings, name, data_dir):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = get_available_jobs()[name](session, data_dir)
    if STATEMENTS[name]:
        return assert_matches_sql(result_df.drop("path"), STATEMENTS[name], data_dir)
    return result_df.collect()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (dataset, name): pool.submit(
                compare, spark, CASES[dataset], name, request.getfixturevalue(dataset)
            )
            for dataset, name in (
                (params["tables"], params["name"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
@pytest.mark.parametrize("tables", CASES)
def test_job_result_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if not statement]
)
@pytest.mark.parametrize("tables", CASES)
def test_job_without_reference_sql_returns_rows_unless_input_is_empty(
    comparisons, tables, name
):
    assert bool(comparisons[tables, name].result()) == (tables != "empty_dir")
