"""Compare each named query that is expressible in SQL with its reference SQL, on typical and edge-case data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from outfall.plans import combined_sql, traffic_sql
from outfall.plans.catalog import discover_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()

# Queries whose reference SQL is not a constant of the same name in the sibling `_sql` module.
SQL_OVERRIDES = {
    "approx_heavy_destinations": traffic_sql.HEAVY_DESTINATIONS,
    "sql_monthly_dashboard": combined_sql.MONTHLY_DASHBOARD,
}

# Approximate aggregates, model scores and arbitrarily nested JSON are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_cost_quartiles",
    "approx_distinct_destinations",
    "approx_flow_size_percentiles",
    "config_setting_changes",
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == "outfall.plans.detection"
    ),
}


def get_reference_sql(name: str) -> str:
    return SQL_OVERRIDES.get(name) or getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


def run_cases(request, spark, queries):
    """Yield a dict of futures, one per selected test case. Small queries mostly wait, so they run concurrently."""

    def run_query(name: str, data_dir: str):
        return queries[name](spark.newSession(), data_dir).toArrow()

    # Initialize foreachBatch support up front, as PySpark's lazy initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(
        lambda batch_df, batch_id: None
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark):
    yield from run_cases(request, spark, QUERIES)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(results, request, name, folder):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(folder))
    assert len(expected) > 0
    assert_same_rows(results[name, folder].result(), expected)
