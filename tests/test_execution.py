"""Tests for user code execution, checked against plain Python loops over the same payloads."""

import bisect
import math
import os
import re
import sys
import time
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from runsheet.execution import calls, experiments, notebooks, queries
from runsheet.execution.chains import Chain
from runsheet.execution.scripts import Script
from runsheet.execution.worker import Worker, call_batches
from runsheet.plans.dealing import build_shuffled_plan
from runsheet.plans.payloads import payload_list
from runsheet.session import materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain
from runsheet.sources.tables import read_table
from tests.support import collect_dict, records, table, collect_tuples

SHOWN_ATTRIBUTES = ["lang", "uuid", "name", "inputKey", "team"]


def calcs(body, max_digits):
    text = (body or {}).get("calcs") or ""
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text) else None


@pytest.fixture(scope="module")
def payloads(spark, disturbed_tables):
    return records(read_table(spark, disturbed_tables, "payloads"))


def test_profiles_one_call_per_payload(spark, disturbed_tables, payloads):
    limits = {row["payload_id"]: calcs(row["body"], 6) for row in payloads}
    max_limit = max(filter(None, limits.values()))
    composites = {
        m
        for n in range(2, math.isqrt(max_limit) + 1)
        for m in range(n * n, max_limit + 1, n)
    }
    primes = [n for n in range(2, max_limit + 1) if n not in composites]

    profiles = records(queries.profile_function_calls(spark, disturbed_tables))
    assert [(row["payload_id"], row["result"], row["failed"]) for row in profiles] == [
        (
            payload_id,
            None if limit is None else bisect.bisect(primes, limit),
            limit is None,
        )
        for payload_id, limit in limits.items()
    ]
    invocations_by_container = defaultdict(list)
    for row in profiles:
        assert row["runtime"] == row["end_time"] - row["start_time"] >= 0
        assert min(row["cpu_user_delta"], row["cpu_kernel_delta"]) >= 0
        assert row["newcontainer"] == (row["invocations"] == 1)
        invocations_by_container[row["uuid"]].append(row["invocations"])
    assert len(invocations_by_container) > 1
    assert all(
        sorted(counts) == list(range(1, len(counts) + 1))
        for counts in invocations_by_container.values()
    )


def test_example_chain_skips_and_repeats_stages(spark, disturbed_tables, payloads):
    expected = []
    for row in payloads:
        if (number := calcs(row["body"], 9)) is None:
            continue
        name = row["body"].get("name") or ""
        steps = [(0, number, number + len(name))]
        while name != "End" and (len(steps) == 1 or steps[-1][2] > 1000):
            steps.append((1, steps[-1][2], steps[-1][2] // 2))
        steps.append((2, steps[-1][2], 3 * steps[-1][2] + 1))
        expected += [
            (row["payload_id"], index, *step) for index, step in enumerate(steps)
        ]
    assert (
        collect_tuples(
            queries.run_function_chain(spark, disturbed_tables).drop("runtime")
        )
        == expected
    )


def test_experiments_execute_all_planned_calls(spark, disturbed_tables, payloads):
    expected = []
    for row in records(read_table(spark, disturbed_tables, "experiments")):
        row = {
            "total_runs": 10,
            "threads": 10,
            "iterations": 1,
            "parent_payload": {},
        } | {name: value for name, value in row.items() if value is not None}
        if not 1 <= row["threads"] <= row["total_runs"]:
            continue
        list_payloads = (payload for payload in payloads if payload["origin"] == "list")
        experiment_payloads = [
            payload
            for payload in list_payloads
            if payload["experiment_id"] == row["experiment_id"]
        ]
        bodies = [p["body"] for p in experiment_payloads if p["body"] is not None] or [
            {}
        ]
        num_calls = row["total_runs"] - row["total_runs"] % row["threads"]
        limits = [
            calcs(row["parent_payload"] | bodies[k % len(bodies)], 9)
            for k in range(num_calls)
        ]
        sums = [
            math.comb(limit + 1, 2) % 1_000_003 for limit in limits if limit is not None
        ]
        expected += [
            (row["experiment_id"], memory, iteration, num_calls, len(sums), sum(sums))
            for memory in sorted(set(row.get("memory_settings", [])) - {None}) or [0]
            for iteration in range(row["iterations"])
        ]
    assert (
        collect_tuples(
            queries.run_experiments(spark, disturbed_tables).drop("avg_runtime")
        )
        == expected
    )


def test_records_return_values_and_exceptions(spark):
    def function(payload):
        if payload is None:
            sys.exit(3)
        return (
            {"text": "\ud800é", 1: [True, None], "none": None}
            if payload
            else 1 / len(payload)
        )

    payloads_df = table(
        spark, "payloads", {"body": {"a": None}}, {"body": {}}, {"body": None}
    )
    assert collect_tuples(
        calls.profile_calls(payloads_df, function), "payload_id", "attributes", "error"
    ) == [
        (1, {"text": "?é", "1": "[true, null]", "none": None}, None),
        (2, None, "ZeroDivisionError: division by zero"),
        (3, None, "SystemExit: 3"),
    ]


def test_worker_crash_does_not_drop_or_duplicate_calls(spark):
    def function(payload):
        if payload["n"] == "1500" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return TaskContext.get().attemptNumber()

    payloads_df = table(
        spark, "payloads", *({"body": {"n": str(n)}} for n in range(4000))
    )
    profiles_df = materialise(calls.profile_calls(payloads_df, function, tasks=2))
    attempts = collect_dict(profiles_df, "payload_id", "attributes.result")
    assert list(attempts) == list(range(1, 4001))
    assert set(attempts.values()) == {"0", "1"}


def test_reads_payloads_from_sliced_arrow_batch():
    bodies = pa.array(
        [{"a": "1"}, None, {"b": None, "c": "3"}], pa.map_(pa.string(), pa.string())
    )
    batch = pa.record_batch([bodies], ["body"]).slice(1)
    added_schema = pa.schema([("seen", pa.string())])
    (result,) = call_batches(
        iter([batch]), lambda _, body: [{"seen": repr(body)}], "body", added_schema
    )
    assert result["seen"].to_pylist() == ["None", "{'b': None, 'c': '3'}"]


@pytest.mark.parametrize("named", [None, -1, 2])
def test_chain_stops_at_nonexistent_stage(named):
    chain = Chain([len, len], lambda *_: named)
    assert [call["stage"] for call in chain.calls(Worker(), {})] == [0]


def test_chain_stops_on_error():
    (failed_stage,) = Chain([int, len]).calls(Worker(), {})
    (failed_transition,) = Chain([len, len], lambda *_: "next").calls(Worker(), {})
    assert failed_stage["error"].startswith("TypeError")
    assert failed_transition["error"].startswith("Transition failed: ValueError")


def test_chain_forwards_stage_output_only_when_enabled():
    stages = [lambda _: {"out": 1, "own": 2}, len]
    payload = {"own": "kept", "in": "replaced"}
    *_, forwarded_call = Chain(stages, transitions={"out": "in"}).calls(
        Worker(), payload
    )
    *_, isolated_call = Chain(stages, pass_payloads=False).calls(Worker(), payload)
    assert forwarded_call["request"] == {"out": "1", "own": "kept", "in": "1"}
    assert isolated_call["request"] == payload


@pytest.mark.parametrize(
    "script", [Script(["cat"]), Script(["printf", "%s"], as_argument=True)]
)
def test_script_prevents_shell_injection(script, tmp_path):
    # Synthetic shell injection attempt.
    payload = {"name": f"'; touch {tmp_path}/x; $(touch {tmp_path}/y) \"é\n"}
    assert script(payload) == payload | {"error_output": "", "exit_code": 0}
    assert not list(tmp_path.iterdir())


def test_records_script_failures():
    failed_call = Worker().call(
        Script(["sh", "-c", "printf '[1]'; printf oops >&2; exit 2"]), {}
    )
    expected = {"standard_output": "[1]", "error_output": "oops", "exit_code": "2"}
    assert failed_call["attributes"] == expected
    assert (
        Worker()
        .call(Script(["no-such-command"]), {})["error"]
        .startswith("FileNotFoundError")
    )


def test_script_timeout_is_opt_in_and_preserves_output():
    assert Script(["true"]).timeout_seconds is None
    assert Script(["sh", "-c", "printf begun; exec sleep 30"], timeout_seconds=1)(
        {}
    ) == {
        "standard_output": "begun",
        "error_output": "",
        "exit_code": None,
        "ended_by": "time limit of 1 s",
    }


def test_cpu_time_includes_script_subprocess():
    cpu_bound_script = Script(
        [sys.executable, "-c", "import time\nwhile time.process_time() < 0.3: pass"]
    )
    call = Worker().call(cpu_bound_script, {})
    assert call["cpu_user_delta"] + call["cpu_kernel_delta"] > 250


def test_script_receives_edge_case_and_duplicate_payloads(query):
    # Synthetic names: one with special characters, and one too long for an atomic pipe write.
    special_name = 'a,"b"\t\né'
    long_name = "x" * 5000
    payloads = [
        {"payload_id": 1, "body": {"calcs": "4", "name": special_name}},
        {"payload_id": 1, "body": {"calcs": "4", "name": special_name}},
        {"payload_id": 2, "body": {"calcs": "5", "name": long_name}},
        {"payload_id": 3, "body": {"calcs": None}},
        {"payload_id": 4, "body": {}},
        {"payload_id": 5, "body": None},
        {"payload_id": None, "body": {"calcs": "0", "name": None}},
    ]
    assert query("run_script_on_payloads", payloads=payloads) == [
        (None, 0, None, None, ""),
        (1, 8, special_name, None, ""),
        (1, 8, special_name, None, ""),
        (2, 10, long_name, None, ""),
        (3, None, None, "no calcs", "bad input"),
        (4, None, None, "no calcs", "bad input"),
    ]


def test_interrupted_experiment_resumes_from_saved_progress(spark, tmp_path, output):
    def function(payload, log_path, crash_on_call=math.inf):
        with Path(log_path).open("a") as file:
            file.write(".")
            if file.tell() >= crash_on_call:
                os._exit(1)

    experiments_df = table(
        spark, "experiments", {"total_runs": 2, "threads": 1, "iterations": 20}
    )
    run = partial(
        experiments.run_experiments,
        experiments_df,
        payload_list(table(spark, "payloads")),
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        run(partial(function, log_path=tmp_path / "first", crash_on_call=40), output)
    summary_df = run(partial(function, log_path=tmp_path / "second"), output)
    assert len((tmp_path / "second").read_text()) == 10
    assert collect_dict(summary_df, "iteration", "calls") == dict.fromkeys(range(20), 2)


def test_warmup_runs_first_and_function_reported_attributes_take_precedence(
    spark, output
):
    def function(payload):
        time.sleep(0.02)
        return {
            "uuid": "own",
            "runtime": 7,
            "newcontainer": 0,
            "lang": "java",
            "vmID": "h",
            "n": 1,
        }

    settings = {"total_runs": 2, "threads": 1, "iterations": 3, "warmup_buffer": 1}
    payloads_df = payload_list(table(spark, "payloads"))
    experiments.run_experiments(
        table(spark, "experiments", settings),
        payloads_df,
        function,
        output,
        calls_per_wave=100,
    )
    runs_df = experiments.load_recorded_runs(spark, output)
    assert (
        collect_tuples(
            runs_df, "uuid", "runtime", "newcontainer", "lang", "vm_id", "extras"
        )
        == [("own", 7, 0, "java", "h", {"n": "1"})] * 6
    )
    timings = collect_tuples(runs_df, "start_time", "iteration", "round_trip_time")
    assert [iteration for _, iteration, _ in timings[:2]] == [0, 0]
    assert all(round_trip >= 20 for *_, round_trip in timings)


def in_order(rows, owner_col, order_col):
    """Group non-null payload bodies by owner and origin, sorted by `order_col`."""
    bodies = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_col]):
        if row["body"] is not None:
            bodies[row[owner_col], row["origin"]].append(row["body"])
    return bodies


def expected_payload(parent_payload, bodies, owner_id, call_index):
    folder_bodies = bodies[owner_id, "folder"]
    list_bodies = bodies[owner_id, "list"] or [{}]
    index = call_index % len(folder_bodies) if folder_bodies else call_index
    return (
        (parent_payload or {})
        | (folder_bodies[index] if folder_bodies else {})
        | list_bodies[index % len(list_bodies)]
    )


def expected_plan_size(experiment):
    """Return (threads, runs per thread), or (0, 0) if the experiment settings are invalid."""
    runs, threads = (
        10 if experiment[n] is None else experiment[n]
        for n in ("total_runs", "threads")
    )
    return (threads, runs // threads) if 1 <= threads <= runs else (0, 0)


def test_notebook_experiments_match_python_reference(spark, disturbed_tables, payloads):
    bodies = in_order(payloads, "experiment_id", "payload_id")
    expected = []
    for experiment in records(read_table(spark, disturbed_tables, "experiments")):
        (threads, runs_per_thread), experiment_id = (
            expected_plan_size(experiment),
            experiment["experiment_id"],
        )
        for call_index in range(
            threads * runs_per_thread if len(experiment["function_names"]) == 1 else 0
        ):
            request = expected_payload(
                experiment["parent_payload"], bodies, experiment_id, call_index
            )
            if (num_calcs := calcs(request, 9)) is not None:
                function_attributes = {"lang": "remote", "uuid": "c" + request["calcs"]}
                values = map(
                    (request | function_attributes | (experiment["tags"] or {})).get,
                    SHOWN_ATTRIBUTES,
                )
                expected.append(
                    (
                        experiment_id,
                        *divmod(call_index, runs_per_thread),
                        *values,
                        0,
                        num_calcs % 97,
                    )
                )
    result = collect_tuples(queries.run_notebook_experiments(spark, disturbed_tables))
    assert [row[:-2] for row in result] == expected != []
    assert all(
        0 <= round_trip == latency + runtime
        for *_, runtime, round_trip, latency in result
    )


def test_notebook_results_are_saved_by_function_and_experiment_name(spark, output):
    def halve(payload):
        return {"half": 10 // int(payload["n"]), "latency": "its own", "runtime": 0}

    options = {
        "threads": 2,
        "runs": 5,
        "payloads": [{"n": 2}, {"n": 0}],
        "tags": {"team": 7},
    }
    for name in ("first", "second"):
        notebooks.run_notebook_experiment(spark, halve, output, name, **options)
    attributes_by_thread = collect_dict(
        notebooks.load_saved_records(spark, output, "halve", "first"),
        "thread_id",
        "attributes",
    )
    assert float(attributes_by_thread[1].pop("roundTripTime")) >= 0 and list(
        attributes_by_thread
    ) == [0, 1]
    assert attributes_by_thread[1] == {
        "threadID": "1",
        "runID": "0",
        "payload": '{"n":"2"}',
        "half": "5",
        "latency": "its own",
        "runtime": "0",
        "team": "7",
    }
    assert read_plain(Folder(spark, output).current() / "failed").count() == 2


def test_restart_runs_only_missing_iterations(spark, tmp_path, output):
    log_path = str(tmp_path / "calls")

    def function(payload):
        with Path(log_path).open("a") as file:
            file.write(".")
        return int(payload["n"])

    payloads_df = payload_list(
        table(spark, "payloads", {"body": {"n": "1"}}, {"body": {"n": "x"}})
    )
    for iterations in (1, 4, 4):
        valid_settings = {"total_runs": 5, "threads": 2, "iterations": iterations}
        experiments_df = table(spark, "experiments", valid_settings, {"threads": 11})
        summary_df = experiments.run_experiments(
            experiments_df, payloads_df, function, output, calls_per_wave=8
        )
        assert len(Path(log_path).read_text()) == 4 * iterations
    assert collect_tuples(summary_df, "iteration", "calls", "successful") == [
        (n, 4, 2) for n in range(4)
    ]
    rejected_df = read_plain(Folder(spark, f"{output}/rejected").current())
    assert collect_tuples(rejected_df) == [(2, "threads_exceed_runs")]
    runs_df = experiments.load_recorded_runs(spark, output).filter(
        "iteration = 0 AND version IS NOT NULL"
    )
    assert collect_tuples(runs_df, "thread_id", "run_no", "payload") == [
        (n, 0, {"n": "1"}) for n in (0, 1)
    ]


def test_shuffled_payload_assignment_is_consistent_across_iterations_and_stages(
    spark, output
):
    settings = {
        "total_runs": 8,
        "threads": 2,
        "iterations": 2,
        "shuffle_payloads": True,
    }
    experiments_df = table(spark, "experiments", settings)
    payloads_df = payload_list(table(spark, "payloads", *[{"body": {}}] * 8))
    experiments.run_experiments(experiments_df, payloads_df, Chain([len, len]), output)
    calls_df = experiments.result_store(spark, output).table("calls")
    slot_cols = ["thread_id", "run_no"]
    assignments = collect_tuples(
        build_shuffled_plan(experiments_df, payloads_df), *slot_cols, "payload_id"
    )
    assert collect_tuples(calls_df, "iteration", "stage", *slot_cols, "payload_id") == [
        (iteration, stage, *row)
        for iteration in (0, 1)
        for stage in (0, 1)
        for row in assignments
    ]
