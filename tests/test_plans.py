"""Tests for payload inheritance and the invariants of shuffled run plans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from runsheet.plans import dealing, queries
from runsheet.plans.payloads import (
    inherited_payloads,
    payload_list,
    write_prepared_payloads,
)
from runsheet.session import HOT_GROUP_ROWS_CONF
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain
from runsheet.sources.tables import read_table
from tests.support import collect_dict, setting, table, collect_tuples

SLOT_KEYS = ["experiment_id", "thread_id", "run_no"]


def test_payload_precedence_is_list_then_folder_then_parent(spark, output):
    experiments_df = table(
        spark, "experiments", {"parent_payload": {"a": "parent", "b": "parent"}}
    )
    payloads_df = table(
        spark,
        "payloads",
        {"origin": "folder", "body": {"b": "folder", "c": "folder"}},
        {"origin": "folder", "body": None},
        {"origin": "folder", "body": {}},
        {"body": {"c": None}},
    )
    assert collect_dict(
        inherited_payloads(experiments_df, payloads_df), "position", "body"
    ) == {
        0: {"a": "parent", "b": "folder", "c": None},
        1: {"a": "parent", "b": "parent", "c": None},
    }
    write_prepared_payloads(experiments_df, payloads_df, output)
    assert collect_tuples(
        read_plain(Folder(spark, output).current() / "unreadable")
    ) == [(1, "folder", 1)]


def collect_shuffled_plan(spark, seed, partitions=1):
    settings = {"total_runs": 50, "threads": 7, "random_state": seed}
    experiments_df = table(spark, "experiments", settings)
    payloads_df = table(
        spark, "payloads", *[{"body": {}}] * 5, {"body": None}
    ).repartition(partitions)
    return collect_tuples(
        dealing.build_shuffled_plan(experiments_df, payload_list(payloads_df)),
        *SLOT_KEYS,
        "payload_id"
    )


def test_shuffled_plan_fills_every_slot_from_replicated_payloads(spark):
    plan = collect_shuffled_plan(spark, None)
    assert [row[1:3] for row in plan] == [
        (thread, run) for thread in range(7) for run in range(7)
    ]
    payload_counts = Counter(row[3] for row in plan)
    assert set(payload_counts) == {1, 2, 3, 4, 5}
    assert max(payload_counts.values()) <= 16


def test_shuffled_plan_depends_only_on_seed(spark):
    plan = collect_shuffled_plan(spark, 42)
    with setting(spark, HOT_GROUP_ROWS_CONF, 2):
        assert collect_shuffled_plan(spark, None, partitions=4) == plan
    assert collect_shuffled_plan(spark, 43) != plan


def test_payloads_are_uniformly_distributed_across_slots(spark):
    settings = ({"total_runs": 3, "threads": 1, "random_state": n} for n in range(900))
    payload_rows = (
        {"experiment_id": n // 3 + 1, "body": {"card": str(n % 3)}} for n in range(2700)
    )
    plan_df = dealing.build_shuffled_plan(
        table(spark, "experiments", *settings),
        payload_list(table(spark, "payloads", *payload_rows)),
    )
    counts = collect_tuples(plan_df.groupBy("run_no", F.col("payload")["card"]).count())
    assert [count for *_, count in counts] == pytest.approx([300] * 9, abs=55)
    assert plan_df.select("payload_id").distinct().count() == 2700


def test_shuffled_plan_has_same_slots_as_ordered_plan(spark, data_folder):
    tables_path = str(data_folder / "sf0.01")
    shuffle_enabled_df = read_table(spark, tables_path, "experiments").filter(
        "shuffle_payloads"
    )
    ordered_plan_df = queries.plan_runs(spark, tables_path).join(
        shuffle_enabled_df, "experiment_id", "left_semi"
    )
    expected_slots = collect_tuples(
        ordered_plan_df.filter("payload_id IS NOT NULL"), *SLOT_KEYS
    )
    assert expected_slots
    assert (
        collect_tuples(queries.shuffle_run_plan(spark, tables_path), *SLOT_KEYS)
        == expected_slots
    )
