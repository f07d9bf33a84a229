"""Test significance tests and approximate aggregations against exact reference computations."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runsheet.analysis import queries
from runsheet.analysis.statistics import (
    approx_latency_percentiles,
    function_baseline_test,
    function_t_test,
    runtime_regressions,
)
from runsheet.infrastructure import queries as infrastructure
from runsheet.infrastructure.hosts import approx_infrastructure_counts
from runsheet.sources.tables import conform_to_schema, read_table
from tests.support import records, table, collect_tuples


def compute_welch_t_test(a, b):
    """Return Welch's t-statistic, degrees of freedom and numerically integrated p-value."""
    squared_sems = [statistics.variance(sample) / len(sample) for sample in (a, b)]
    if not any(squared_sems):
        return None, None, None
    t = (statistics.mean(a) - statistics.mean(b)) / math.sqrt(sum(squared_sems))
    dof = sum(squared_sems) ** 2 / sum(
        v * v / (len(sample) - 1) for v, sample in zip(squared_sems, (a, b))
    )
    # Use a finer grid near 0, where the integrand is steep at low degrees of freedom.
    angles = math.atan2(math.sqrt(dof), abs(t)) * np.linspace(0, 1, 200_001) ** 2
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    p_value = scale * np.trapezoid(np.sin(angles) ** (dof - 1), angles)
    return t, dof, p_value if p_value >= 1e-9 else 0


def check_t_tests(result_df, runs):
    samples = defaultdict(list)
    for memory, name, runtime, version in runs:
        if None not in (memory, name, runtime, version):
            samples[memory, name].append(runtime)
    valid_samples = sorted(
        (key, sample) for key, sample in samples.items() if len(sample) > 1
    )
    expected = [
        (
            *key_a,
            key_b[1],
            len(a),
            len(b),
            statistics.mean(a),
            statistics.mean(b),
            *compute_welch_t_test(a, b),
        )
        for (key_a, a), (key_b, b) in itertools.combinations(valid_samples, 2)
        if key_a[0] == key_b[0]
    ]
    assert expected
    for row, expected_row in zip(collect_tuples(result_df), expected, strict=True):
        assert row[:5] == expected_row[:5]
        assert row[5:] == pytest.approx(expected_row[5:])


def collect_runtime_samples(runs_df):
    return collect_tuples(
        runs_df, "function_memory", "function_name", "runtime", "version"
    )


def test_t_test_handles_edge_case_samples(spark):
    rng = random.Random(1)
    samples = {
        "f": rng.choices(range(90, 120), k=40),
        "F": rng.choices(range(80, 140), k=3),
        "far": rng.choices(range(900, 910), k=50),
        "flat": [7, 7],
        "flat too": [9, 9, 9, None],
        "lonely": [5],
        None: [1, 2],
    }
    rows = [
        {"function_name": name, "function_memory": 128, "runtime": runtime}
        for name, runtimes in samples.items()
        for runtime in runtimes
    ]
    runs_df = table(spark, "runs", *rows)
    check_t_tests(function_t_test(runs_df), collect_runtime_samples(runs_df))


def test_t_test_matches_reference_on_sample_tables(spark, data_folder):
    tables_dir = str(data_folder / "sf0.01")
    runs_df = read_table(spark, tables_dir, "runs")
    check_t_tests(
        queries.function_t_test(spark, tables_dir), collect_runtime_samples(runs_df)
    )


def generate_large_runs_df(spark):
    row_id = F.col("id")
    columns = {
        "version": F.lit("1"),
        "platform": F.when(row_id % 50_000 > 0, "busy"),
        "received_at": F.timestamp_seconds(row_id),
        "uuid": row_id % 70_000,
        "vm_id": F.lit(""),
        "runtime": F.lit(500),
        "round_trip_time": F.pmod(F.xxhash64(row_id), F.lit(10**6)) / 100,
    }
    return conform_to_schema(spark.range(150_000).withColumns(columns), "runs")


def check_percentiles(result_df, runs_df):
    groups = defaultdict(list)
    latency_df = runs_df.filter("version IS NOT NULL").withColumn(
        "ms", runs_df.round_trip_time - runs_df.runtime
    )
    for *key, latency_ms in collect_tuples(
        latency_df.dropna(subset="ms"), *result_df.columns[:3], "ms"
    ):
        groups[tuple(key)].append(float(latency_ms))
    rows = collect_tuples(result_df)
    assert [row[:4] for row in rows] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for row, values in zip(rows, groups.values()):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_latency_percentile_rank_error_is_within_half_a_percent(
    spark, disturbed_tables
):
    check_percentiles(
        approx_latency_percentiles(generate_large_runs_df(spark)),
        generate_large_runs_df(spark),
    )
    runs_df = read_table(spark, disturbed_tables, "runs")
    check_percentiles(
        queries.approx_latency_percentiles(spark, disturbed_tables), runs_df
    )


def check_counts(result_df, runs_df):
    groups = defaultdict(list)
    columns = ["platform", "received_at", "uuid", "vm_id"]
    for platform, received_at, *keys in collect_tuples(
        runs_df.filter("version IS NOT NULL"), *columns
    ):
        for day in (received_at.date(), None):
            groups[platform, day].append(keys)
    rows = records(result_df)
    assert len(rows) == len(groups)
    for row in rows:
        group_rows = groups[row["platform"], row["day"]]
        assert row["runs"] == len(group_rows)
        for estimate, keys in zip((row["containers"], row["hosts"]), zip(*group_rows)):
            assert estimate == pytest.approx(len(set(keys) - {None, ""}), rel=0.03)


def test_approx_infrastructure_counts_are_within_tolerance(spark, disturbed_tables):
    check_counts(
        approx_infrastructure_counts(generate_large_runs_df(spark)),
        generate_large_runs_df(spark),
    )
    runs_df = read_table(spark, disturbed_tables, "runs")
    check_counts(
        infrastructure.approx_infrastructure_counts(spark, disturbed_tables), runs_df
    )


def test_baseline_p_values_match_pairwise_t_tests(spark, disturbed_tables):
    runs_df = read_table(spark, disturbed_tables, "runs")
    pairwise_p_values = {
        (
            row["function_memory"],
            frozenset([row["function_a"], row["function_b"]]),
        ): row["p_value"]
        for row in records(function_t_test(runs_df))
    }
    baseline_results = records(function_baseline_test(runs_df))
    assert baseline_results and all(
        row["n"] <= row["baseline_n"] for row in baseline_results
    )
    for row in baseline_results:
        pair_key = row["function_memory"], frozenset(
            [row["function"], row["baseline_function"]]
        )
        assert row["p_value"] == pytest.approx(pairwise_p_values[pair_key])


@pytest.mark.usefixtures("any_group_size")
def test_runtime_regressions_use_previous_sample_as_baseline(spark, disturbed_tables):
    runs_df, experiments_df = (
        read_table(spark, disturbed_tables, name) for name in ("runs", "experiments")
    )
    start_times = dict(collect_tuples(experiments_df, "experiment_id", "started_at"))
    workload_columns = [
        "function_name",
        "lang",
        "platform",
        "function_memory",
    ]
    sample_sizes = defaultdict(Counter)
    warm_runs_df = runs_df.filter("newcontainer = 0").dropna(
        subset=["version", "function_name", "runtime"]
    )
    for experiment_id, *key in collect_tuples(
        warm_runs_df, "experiment_id", *workload_columns, "payload.calcs"
    ):
        if experiment_id in start_times:
            sample_sizes[tuple(key)][start_times[experiment_id], experiment_id] += 1
    expected = {
        (current_id, *key, baseline_id, n, baseline_n)
        for key, sizes in sample_sizes.items()
        for ((_, baseline_id), baseline_n), ((_, current_id), n) in itertools.pairwise(
            sorted(sample for sample in sizes.items() if sample[1] > 1)
        )
    }
    assert (
        {
            row[:9]
            for row in collect_tuples(runtime_regressions(runs_df, experiments_df))
        }
        == expected
        != set()
    )
