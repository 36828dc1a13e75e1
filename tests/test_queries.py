"""Tests for all built-in queries on sample, edge-case and empty tables, against reference SQL if any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ratecraft.plans.index import all_queries
from tests.support import assert_same_rows, get_physical_plan, run_sql, write_tables

QUERIES = all_queries()
WORKERS = 6

JOIN_QUERIES = [
    "recommend_for_users",
    "recommend_each_newcomer",
    "cross_validate_predictors",
    "leave_one_out_error",
    "ranking_quality",
    "check_prediction_range",
    "check_cold_item_accounting",
    "predict_item_mean",
    "predict_baseline",
]

# Queries without reference SQL are only smoke-tested. Other modules check their operators' results.
CASES = [
    (name, tables)
    for tables in ("sample", "awkward", "empty")
    for name, query in QUERIES.items()
    if query.sql or tables != "sample"
]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": data_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each query uses only one core on these small tables."""

    def run_query(name: str, tables: str) -> tuple[pa.Table, str]:
        result = QUERIES[name].run(spark, folders[tables])
        return result.toArrow(), get_physical_plan(result)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(WORKERS)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(name, tables, folders, runs):
    result, plan = runs[name, tables].result()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if QUERIES[name].sql:
        expected = run_sql(QUERIES[name].sql, folders[tables])
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
