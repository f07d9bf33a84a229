"""Tests for which columns a full report shuffles, and that partitioning does not affect its text."""

import re
from runsheet.session import materialise_bucketed
from tests.support import executed_plans, create_df, setting, table, collect_tuples

SETTINGS = {
    "iterations": 2,
    "combine_sheets": True,
    "warmup_buffer": 0,
    "output_groups": ["uuid", "zTenancy[vmID]"],
    "output_raw_of_group": ["uuid"],
    "show_as_list": ["vmID"],
}
# Columns that hold records, partial and final sums, and the report text.
WIDE_COLUMNS = {"attributes", "amounts", "isEmpty", "totals", "line"}


def create_runs_df(spark, sheet_keys):
    defaults = {"vm_id": "h", "cpu_type": "X", "start_time": 0}
    runs = [
        defaults | sheet_key | {"uuid": f"u{i % 2}", "end_time": i + 1, "runtime": i}
        for i, sheet_key in enumerate(sheet_keys)
    ]
    return table(spark, "runs", *runs)


def capture_shuffled_columns(spark, build_df):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.ui.explainMode", "formatted"),
        executed_plans(spark) as plans,
    ):
        rows = collect_tuples(build_df())
    assert plans
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return rows, set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def get_shuffled_columns(spark, render):
    runs_df = create_runs_df(spark, [{"iteration": i % 2} for i in range(6)])
    experiments_df = table(spark, "experiments", SETTINGS)
    lines, shuffled_columns = capture_shuffled_columns(
        spark, lambda: render(runs_df, experiments_df)
    )
    assert "Category uuid with u1:" in [row[-1] for row in lines]
    return shuffled_columns


def test_materialise_bucketed_avoids_shuffle_after_union_and_leaves_no_table(spark):
    rows = [(None, 1), ("a", 2), ("a", 3)]
    tables_before = spark.catalog.listTables()
    bucketed_df = materialise_bucketed(
        create_df(spark, "key string, n int", rows), "rows", 4, ["key"]
    )
    assert spark.catalog.listTables() == tables_before
    union_df = bucketed_df.union(bucketed_df.filter("n > 2"))
    sums, shuffled_columns = capture_shuffled_columns(
        spark, lambda: union_df.groupBy("key").sum("n")
    )
    assert sums == [(None, 1), ("a", 8)]
    assert not shuffled_columns
