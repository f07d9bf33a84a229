"""Test corpus queries for SQL equivalence, empty input handling and expected physical plans."""

import re

import pytest

from runsheet.catalog import public_functions
from runsheet.llm import queries, statements
from tests.llm.corpus import documents, write_tables
from tests.support import (
    assert_same_records,
    executed_plans,
    create_df,
    records,
    setting,
    query_duckdb,
)

QUERIES = public_functions(queries)
JVM_ONLY_QUERIES = {"licence_scan", "quality_verdicts"}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(statements, name.upper())]
)
def test_query_matches_reference_sql(spark, data_folder, name):
    tables_dir = data_folder / "sf0.01"
    expected = query_duckdb(getattr(statements, name.upper()), tables_dir)
    assert_same_records(records(QUERIES[name](spark, str(tables_dir))), expected)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        documents=documents(spark),
        pages=create_df(spark, "page_id bigint, url string", []),
        benchmark=create_df(spark, "item_id bigint, text string", []),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_plans_avoid_forbidden_operators(
    spark, empty_tables, name
):
    # The secret is a dummy test value.
    with setting(spark, queries.PSEUDONYM_SECRET, "test"), executed_plans(
        spark
    ) as plans:
        assert QUERIES[name](spark, empty_tables).collect() == []
    forbidden_operators = "Cartesian|NestedLoop|BatchEvalPython"
    forbidden_operators += (
        "|EvalPython|InArrow|InPandas" if name in JVM_ONLY_QUERIES else ""
    )
    assert plans and not re.search(forbidden_operators, "".join(plans))
