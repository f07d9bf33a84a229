"""Tests for operator correctness against brute-force references, and for data skew handling."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql import functions as F

from runsheet.operators.components import connected_components
from runsheet.operators.joins import (
    join_lookup,
    join_lookup_salting_nulls,
    join_lookup_salted,
    member_pairs,
)
from runsheet.operators.ordered import with_row_number, ordered_scan
from runsheet.operators.percentiles import describe_groups
from runsheet.operators.rows import repeat_rows, first_per_group, union_arrays_per_group
from runsheet.operators.slices import slice_skewed_groups
from runsheet.session import HOT_GROUP_ROWS_CONF
from tests.support import at, collect_dict, create_df, records, setting, collect_tuples


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_python_reference(spark, keys):
    rng = random.Random(1)
    rows = [
        {
            "id": row_id,
            "key": rng.choice([None, None, None, "", "é", f"rare{row_id}"]),
            "time": at(rng.randrange(20) / 1_000_000),
            "amount": rng.randrange(-9, 9),
            "note": rng.choice([None, {"n": str(row_id)}]),
        }
        for row_id in range(400)
    ]
    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        group = groups[tuple(row[key] for key in keys)]
        previous_note = group[-1]["note"] if group else None
        group.append(row)
        amounts = [member["amount"] for member in group]
        expected.append((row["id"], sum(amounts), min(amounts), previous_note))

    schema = "id int, key string, time timestamp, amount int, note map<string,string>"
    result_df = ordered_scan(
        create_df(spark, schema, rows),
        keys,
        ["time", "id"],
        totals={"total": F.col("amount")},
        least={"lowest": F.col("amount")},
        previous={"before": F.col("note")},
    )
    assert collect_tuples(result_df, "id", "total", "lowest", "before") == sorted(
        expected
    )


@pytest.mark.usefixtures("any_group_size")
def test_row_numbers_are_unaffected_by_slice_boundaries_from_another_df(spark):
    full_df = spark.range(300).withColumn("key", F.col("id") % 2)
    subset_df = full_df.filter((F.col("id") < 10) | (F.col("id") >= 290))
    row_numbers = collect_dict(
        with_row_number(subset_df, ["key"], ["id"], "place", like=full_df),
        "id",
        "place",
    )
    assert list(row_numbers.values()) == [n // 2 + 1 for n in range(20)]


def test_splits_only_skewed_groups_into_balanced_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(90_000).withColumns({"key": key, "tie": F.lit(0)})
    with setting(spark, HOT_GROUP_ROWS_CONF, 1000):
        assert slice_skewed_groups(df.filter("key >= 0"), ["key"], ["id"]) is None
        slicing = slice_skewed_groups(df, ["key"], ["tie", "id"])
    slices = collect_tuples(slicing.sliced(df).groupBy("key", "_slice").count())
    assert max(size for _, _, size in slices) < 9000
    unskewed_keys = [key for key, _, _ in slices if key >= 0]
    assert len(unskewed_keys) == len(set(unskewed_keys))


@pytest.mark.usefixtures("any_group_size")
def test_describe_matches_numpy(spark):
    values = random.Random(3).choices(range(-20, 60), k=333)
    rows = [("many", value) for value in [*values, None]] + [("one", 5), ("none", None)]
    df = create_df(spark, "key string, x bigint", rows)
    multi_row_stats, single_row_stats = records(
        describe_groups(df, ["key"], "x", [1, 50, 99])
    )
    quantiles = [min(values), *np.percentile(values, [1, 50, 99]), max(values)]
    expected = [
        "many",
        333,
        statistics.mean(values),
        statistics.stdev(values),
        *quantiles,
    ]
    assert list(multi_row_stats.values()) == pytest.approx(expected)
    assert list(single_row_stats.values()) == ["one", 1, 5, None, 5, 5, 5, 5, 5]


def test_connected_components_handles_long_paths(spark):
    path_nodes = random.Random(4).sample(range(100, 300), 200)
    edges = [*itertools.pairwise(path_nodes), (1, 2), (2, 1), (3, 2), (7, 7), (8, None)]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert collect_dict(components_df, "node", "component") == {
        2: 1,
        3: 1,
    } | dict.fromkeys(range(101, 300), 100)


@pytest.mark.parametrize("tile_members", [3, 500])
def test_generates_each_pair_once_regardless_of_tile_size(spark, tile_members):
    members_df = create_df(
        spark, "key int, id int", [(1, n) for n in range(20)] + [(2, 0)]
    )
    pairs_df = member_pairs(members_df, ["key"], "id", tile_members)
    assert collect_tuples(pairs_df.select(F.col("a.id").alias("a"), "b.id")) == list(
        itertools.combinations(range(20), 2)
    )


def test_join_lookup_allows_aqe_skew_join(spark, capsys):
    key = F.when(F.col("id") % 2 == 0, None).otherwise(F.col("id"))
    df = spark.range(0, 40_000, numPartitions=8).withColumn("key", key)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with ExitStack() as stack:
        for name, value in skew_join_conf.items():
            stack.enter_context(setting(spark, name, value))
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg(
            F.max(F.col("count") + F.col("id"))
        )
        assert dict(aggregated_df.collect())[None] == 20_000 + 39_998
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 600)
    )
    with (
        setting(spark, HOT_GROUP_ROWS_CONF, 100),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        counts_df = df.groupBy("key").count()
        joined_df = join_lookup_salted(
            df, counts_df, ["key"], size="count", identity="id"
        )
        assert records(joined_df) == records(join_lookup(df, counts_df, ["key"]))
        hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
            "key IS NULL"
        )
        assert (
            max(size for _, size in collect_tuples(hot_key_df.groupBy("task").count()))
            < 2000
        )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    df = create_df(spark, "n int", [(45_000,), (1,), (0,), (-2,), (None,)])
    expanded_df = repeat_rows(df, F.col("n"), "index").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = expanded_df.groupBy("n").agg(
        F.count("*"),
        F.count_distinct("index"),
        F.max("index"),
        F.count_distinct("task") > 1,
    )
    assert collect_tuples(summary_df) == [
        (1, 1, 1, 0, False),
        (45_000, 45_000, 45_000, 44_999, True),
    ]


def test_first_per_group_preserves_nulls(spark):
    df = create_df(
        spark, "key int, place int, text string", [(None, 2, "b"), (None, 1, None)]
    )
    assert collect_tuples(first_per_group(df, ["key"], ["place"], n=F.count("*"))) == [
        (None, 1, None, 2)
    ]


def test_unions_arrays_per_group(spark):
    rows = [(1, ["b", "a"]), (1, ["b", "a"]), (1, ["B"]), (1, None), (2, [])]
    arrays_df = create_df(spark, "key int, names array<string>", rows)
    result_df = union_arrays_per_group(
        arrays_df, ["key"], {"names": F.col("names")}, {"rows": F.lit(1)}
    )
    assert collect_tuples(result_df) == [(1, ["B", "a", "b"], 4), (2, [], 1)]


def test_null_join_keys_are_salted_across_partitions(spark):
    df = spark.range(900).selectExpr("id", "IF(id < 2, id, NULL) AS key")
    lookup_df = spark.range(1).selectExpr("id AS key", "'found' AS fact").hint("merge")
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = join_lookup_salting_nulls(df, lookup_df, ["key"], identity=["id"])
        rows = collect_tuples(
            joined_df.selectExpr("id", "fact", "spark_partition_id()")
        )
    assert [row[:2] for row in rows] == [
        (0, "found"),
        *((n, None) for n in range(1, 900)),
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 450
