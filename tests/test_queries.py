"""Tests that every catalog query matches its reference SQL and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from runsheet import catalog
from runsheet.session import HOT_GROUP_ROWS_CONF, materialise
from runsheet.sources.tables import SCHEMAS, empty_table
from tests.support import (
    assert_same_records,
    executed_plans,
    records,
    setting,
    query_duckdb,
)

QUERIES = catalog.queries()
STATEMENTS = catalog.sql_statements()
UNSCALABLE_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython"]
# A single-partition shuffle is allowed only after each task has reduced its input to one row.
UNAGGREGATED_SINGLE_PARTITION = re.compile(
    r"Exchange SinglePartition.*\n(?!.*(?:Aggregate\(keys?=\[\]|Limit))"
)


def run_queries_concurrently(request, spark, tables_path):
    """Run the queries for all selected tests that use the requesting fixture.

    Queries run concurrently because a single query leaves most cores idle. Returns a dict
    mapping each query name to a completed future of its records and executed plans.
    """

    def run_query(name):
        with executed_plans(spark) as plans:
            return records(QUERIES[name](spark, tables_path)), plans

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(request, spark, data_folder):
    return run_queries_concurrently(request, spark, str(data_folder / "sf0.01"))


@pytest.fixture(scope="module")
def disturbed_results(request, spark, disturbed_tables):
    with setting(spark, HOT_GROUP_ROWS_CONF, 40):
        return run_queries_concurrently(request, spark, disturbed_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        empty_table(spark, name).write.parquet(f"{folder}/{name}.parquet")
    return run_queries_concurrently(request, spark, str(folder))


def check_query_result(results, name, tables_path):
    (rows, plans), expected = results[name].result(), query_duckdb(
        STATEMENTS[name], tables_path
    )
    assert expected
    assert_same_records(rows, expected)
    assert_plans_scalable(plans)


def assert_plans_scalable(plans):
    assert plans
    for plan in plans:
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert not UNAGGREGATED_SINGLE_PARTITION.search(plan)


def test_plan_check_detects_single_partition_shuffle_upstream_of_checkpoint(spark):
    with executed_plans(spark) as plans:
        materialise(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY id)")
        ).collect()
    with pytest.raises(AssertionError, match="SinglePartition"):
        assert_plans_scalable(plans)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(empty_results, name):
    rows, plans = empty_results[name].result()
    assert rows == []
    # The global sweep over all runs gets its partition boundaries by sampling, and empty tables
    # have no rows to sample.
    if name != "runtime_overlap_all_runs":
        assert_plans_scalable(plans)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_folder, capsys):
    QUERIES["function_cost"](spark, str(data_folder / "sf0.01")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(runtime,0)" in plan
    assert (
        "struct<version:string,function_name:string,function_memory:int,runtime:bigint>"
        in plan
    )
