"""Tests that every report with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest

from rollbook.definitions import load_sql_definition
from tests.compare import assert_matches_sql
from tests.sessions import create_cluster_like_session

PACKAGES = {
    definition.name.removesuffix(".sql"): package
    for package in ("plans", "streaming", "quality", "trends", "identity")
    for definition in files("rollbook").joinpath(package, "sql").iterdir()
}


def assert_query_matches_definition(spark, data_dir, name):
    query_fn = getattr(import_module(f"rollbook.{PACKAGES[name]}.queries"), name)
    result_df = query_fn(spark, str(data_dir)).drop("detected_at")
    assert_matches_sql(result_df, data_dir, load_sql_definition(PACKAGES[name], name))


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield a future per selected test case, run concurrently since each leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def run_comparison(tables, name):
        session = (
            create_cluster_like_session(spark)
            if tables == "odd"
            else spark.newSession()
        )
        assert_query_matches_definition(session, data_dirs[tables], name)

    cases = [
        case for case in request.session.items if "comparisons" in case.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_comparison, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(PACKAGES))
def test_report_matches_sql_definition(request, comparisons, name, tables):
    comparisons[request.node].result()
