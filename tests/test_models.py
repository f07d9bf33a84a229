"""Tests that the models are accurate on held-out data and free of data leakage."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from runsheet.models import configurations, queries
from runsheet.models.cpu_accounting import RuntimeModel, fit_runtime_model
from runsheet.models.effects import fit_two_way_effects
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain
from runsheet.sources.tables import read_table
from tests.support import (
    collect_dict,
    create_df,
    records,
    query_duckdb,
    table,
    collect_tuples,
)

WORKLOAD_KEYS = ["function_name", "lang", "calcs"]
VALID_SIZE_FILTER = (
    "function_memory > 0 AND regexp_full_match(payload['calcs'], '[0-9]{1,9}')"
)
WARM_RUNTIME_TARGET = {
    "value": "user_runtime",
    "split": "min(run_id)",
    "only": "newcontainer = 0",
}
COST_TARGET = {
    "value": "runtime * function_memory * 1667e-8",
    "split": "experiment_id",
    "only": "true",
}
# Per model: target definition, grouping keys, and keys that match held-out cells to training cells.
MODELS = {
    "predict_runtime_across_memory": (
        WARM_RUNTIME_TARGET,
        [*WORKLOAD_KEYS, "function_memory"],
        WORKLOAD_KEYS,
    ),
    "predict_runtime_across_cpus": (
        WARM_RUNTIME_TARGET,
        [*WORKLOAD_KEYS, "function_memory", "cpu_type", "cpu_model"],
        [*WORKLOAD_KEYS, "function_memory"],
    ),
    "predict_workload_cost": (
        COST_TARGET,
        [
            "experiment_id",
            "platform",
            "function_name",
            "lang",
            "function_memory",
            "calcs",
        ],
        ["function_name"],
    ),
}


def query_expected_cells(tables_dir, keys, value, split, only):
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in [*keys, "version"])
    sql = f"""
        SELECT {", ".join(keys)}, avg({value}) AS actual, {split} % 5 = 0 AS held_out
        FROM (SELECT *, payload['calcs']::INT AS calcs FROM runs WHERE {VALID_SIZE_FILTER})
        WHERE {not_null_filter} AND {value} > 0 AND {only}
        GROUP BY {", ".join(keys)}"""
    return query_duckdb(sql, tables_dir)


def evaluate_model(spark, name, tables_dir, output):
    """Validate a model's output and return the median relative errors of model and baseline."""
    target, keys, match_keys = MODELS[name]
    cells = query_expected_cells(tables_dir, keys, **target)
    training_values = defaultdict(list)

    def get_training_values(cell):
        return training_values[tuple(cell[key] for key in match_keys)]

    for cell in cells:
        if not cell["held_out"]:
            get_training_values(cell).append(cell["actual"])
    expected = [
        cell for cell in cells if cell["held_out"] and get_training_values(cell)
    ]
    rows = records(getattr(queries, name)(spark, tables_dir, output))
    assert [list(row.values())[:-1] for row in rows] == [
        pytest.approx(list(cell.values())[:-1]) for cell in expected
    ]
    assert all(0 < row["predicted"] < math.inf for row in rows)

    training_median = statistics.median(
        cell["actual"] for cell in cells if not cell["held_out"]
    )
    baselines = [
        (
            training_median
            if target is COST_TARGET
            else statistics.mean(get_training_values(row))
        )
        for row in rows
    ]
    errors = [abs(row["predicted"] / row["actual"] - 1) for row in rows]
    (saved_metrics,) = records(
        read_plain(Folder(spark, output).current() / "accuracy", "json")
    )
    expected_mape = 100 * statistics.mean(errors)
    assert saved_metrics["mean_absolute_percentage_error"] == pytest.approx(
        expected_mape
    )
    baseline_errors = [
        abs(baseline / row["actual"] - 1) for baseline, row in zip(baselines, rows)
    ]
    return statistics.median(errors), statistics.median(baseline_errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(("name", "share"), list(zip(MODELS, [0.5, 0.75, 0.6])))
def test_model_outperforms_naive_baseline(
    spark, data_folder, output, scale, name, share
):
    error, baseline_error = evaluate_model(
        spark, name, str(data_folder / scale), output
    )
    assert error <= share * baseline_error


@pytest.mark.parametrize("name", MODELS)
def test_model_predicts_all_held_out_cells_on_dirty_data(
    spark, disturbed_tables, output, name
):
    evaluate_model(spark, name, disturbed_tables, output)


@pytest.mark.parametrize(
    "model",
    [
        configurations.runtime_across_memory,
        configurations.runtime_across_cpus,
        configurations.workload_cost,
    ],
)
def test_held_out_runtimes_do_not_leak_into_training(spark, model):
    def make_run(run_id, memory, cpu, runtime):
        return {
            **dict.fromkeys(["run_id", "experiment_id"], run_id),
            **dict.fromkeys(["function_name", "lang", "platform", "cpu_model"], "x"),
            **dict.fromkeys(["runtime", "user_runtime"], runtime),
            **{"function_memory": memory, "cpu_type": cpu},
            **{"newcontainer": 0, "payload": {"calcs": "10"}},
        }

    def predict(held_out_runtime):
        training_runs = [
            make_run(1, 256, "A", 800),
            make_run(2, 512, "A", 400),
            make_run(3, 512, "B", 300),
        ]
        held_out_runs = [make_run(5, 1024, "A", held_out_runtime)]
        if model is configurations.runtime_across_cpus:
            held_out_runs = [make_run(5, 256, "B", held_out_runtime)]
        ((value,),) = collect_tuples(
            model(table(spark, "runs", *training_runs, *held_out_runs)), "predicted"
        )
        return value

    assert predict(200) == pytest.approx(predict(90_000))


def test_cpu_accounting_model_predicts_runtime_and_can_be_reloaded(
    spark, data_folder, output
):
    tables_dir = str(data_folder / "sf0.01")
    rows = records(queries.fit_runtime_model(spark, tables_dir, output))
    assert len(rows) > 30
    assert all(row["run_id"] % 5 == 0 for row in rows)
    total_abs_error = sum(abs(row["predicted"] - row["actual"]) for row in rows)
    assert total_abs_error <= 0.02 * sum(row["actual"] for row in rows)

    expected = pytest.approx({row["run_id"]: row["predicted"] for row in rows})
    runs_df = read_table(spark, tables_dir, "runs")
    held_out_df = runs_df.filter(runs_df.run_id.isin([row["run_id"] for row in rows]))
    scored_df = held_out_df.withColumn(
        "predicted", RuntimeModel.load(spark, output).prediction()
    )
    assert collect_dict(scored_df, "run_id", "predicted") == expected

    factor = F.when(runs_df.run_id % 5 == 0, 7).otherwise(1)
    perturbed_df = runs_df.withColumns(
        {"user_runtime": runs_df.user_runtime * factor, "runtime": F.lit(1)}
    )
    assert (
        collect_dict(fit_runtime_model(perturbed_df, output), "run_id", "predicted")
        == expected
    )


def test_predicts_all_valid_held_out_runs(spark, disturbed_tables, output):
    sql = """
        SELECT run_id, user_runtime AS actual
        FROM runs
        WHERE version IS NOT NULL AND user_runtime > 0 AND cpu_cores > 0 AND run_id % 5 = 0
          AND (cpu_user_delta + cpu_kernel_delta + cpu_idle_delta + cpu_iowait_delta
               + cpu_steal_delta) IS NOT NULL"""
    rows = records(queries.fit_runtime_model(spark, disturbed_tables, output))
    assert all(math.isfinite(row.pop("predicted")) for row in rows)
    assert rows == query_duckdb(sql, disturbed_tables)


def test_model_falls_back_to_cpu_accounting_without_training_data(spark, output):
    deltas = {
        f"cpu_{state}_delta": 4
        for state in ("user", "kernel", "idle", "iowait", "steal")
    }
    runs_df = table(
        spark, "runs", deltas | {"run_id": 5, "user_runtime": 1, "cpu_cores": 2}
    )
    assert collect_tuples(fit_runtime_model(runs_df, output)) == [(5, 1, 100.0)]


def test_two_way_effects_converge_on_chained_conditions(spark):
    # Each subject is observed under only two adjacent conditions, so convergence is slow.
    rows = [
        (n, n + offset, 10.0 * n + n + offset, 1.0)
        for n in range(3)
        for offset in (0, 1)
    ]
    cells_df = create_df(
        spark, "subject int, condition int, y double, weight double", rows
    )
    _, effects_df = fit_two_way_effects(
        cells_df, ["subject"], ["condition"], shrinkage=0
    )
    assert [effect for _, effect in collect_tuples(effects_df)] == pytest.approx(
        [-1.5, -0.5, 0.5, 1.5], abs=0.01
    )
