"""Tests for ingest job tables, quarantine outputs and stores. Malformed bodies are synthetic."""

import json
from decimal import Decimal

from runsheet.ingest import (
    folders,
    normalise,
    queries,
    responses,
    run_files,
    run_table,
    upserts,
)
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain, read_routed
from runsheet.sinks.stores import Store
from tests.support import at, collect_dict, records, table, collect_tuples, write_files


def make_run_files(spark, *bodies):
    return table(spark, "run_files", *({"body": body} for body in bodies))


def test_deduplicates_responses_and_preserves_attributes(spark, output):
    response_rows = [
        {
            "client": "aws_cli",
            "body": '{"version": 1, "own": [1]}{"StatusCode": 200}',
            "stage": 2,
        },
        {"body": "<html>"},
        {"call_id": 2, "run_no": 2, "sent_at": at(2), "body": "<html>"},
        {"body": '{"errorMessage": "late"}'},
    ]
    experiments_df = table(spark, "experiments", {})
    responses.collect_responses(
        table(spark, "responses", *response_rows[:3]), experiments_df, output
    )
    outcomes_df = responses.collect_responses(
        table(spark, "responses", *response_rows), experiments_df, output
    )

    assert collect_dict(outcomes_df, "call_id", "status") == {
        1: "ok",
        2: "unreadable",
        4: "no_version",
    }
    store = Store(spark, output)
    assert collect_tuples(
        store.table("runs"), "stage", "payload", "round_trip_time", "attributes"
    ) == [(2, "{}", 100, {"version": "1", "own": "[1]"})]
    quarantined = collect_dict(store.table("quarantine"), "call_id", "body")
    assert quarantined == {2: "<html>", 4: response_rows[3]["body"]}


def test_audit_quarantines_invalid_files(spark, output):
    valid_body = '{"version": 1, "runtime": 5}'
    audit_df = run_files.audit_files(
        make_run_files(spark, valid_body, valid_body, None, "[]"), output
    )
    assert collect_dict(audit_df, "file_id", "copy_of") == {
        1: None,
        2: 1,
        3: None,
        4: None,
    }
    quarantine_df = read_plain(Folder(spark, output).current() / "quarantine")
    assert collect_dict(quarantine_df, "status", "body") == {
        "empty": None,
        "unreadable": "[]",
    }
    assert collect_tuples(quarantine_df, "file_id") == [(3,), (4,)]


def test_normalisation_preserves_extras_and_quarantines_invalid_records(spark, output):
    java_body = '{"version": 1, "lang": "java", "cpuIowaitDelta": 3, "cpuIOWaitDelta": 9, "own": true}'
    files_df = make_run_files(spark, java_body, "{}", "{")
    (normalised,) = records(normalise.write_normalised_records(files_df, output))
    assert (normalised["cpu_iowait_ms"], normalised["extras"]["own"]) == (30, "true")
    quarantine_df = read_routed(Folder(spark, output).current(), "quarantine")
    assert collect_dict(quarantine_df, "body", "status") == {
        "{}": "no_version",
        "{": "unreadable",
    }


def test_converts_run_files_to_runs_table(spark):
    runner_record = {
        "version": "0.5",
        "1_run_id": "3",
        "2_thread_id": "0",
        "cpuType": "X - Model 7",
        "cpuModel": "7",
        "cpuUsrDelta": "4",
        "roundTripTime": "12.345",
        "payload": '{"calcs": "40"; "name": "a;b"}',
        "zAll": "Final Results:",
        "own": "1",
    }
    notebook_record = {
        "threadID": 2,
        "bootTime": 9,
        "runtime": "n/a",
        "payload": {"calcs": 5},
    }
    files_df = table(
        spark,
        "run_files",
        {"folder": "history/f-trial-512MBs-run2-1", "body": json.dumps(runner_record)},
        {"body": json.dumps(notebook_record)},
        {"body": "{"},
    )
    runs_df = run_table.files_to_runs(files_df).drop("experiment_id", "received_at")
    first, second = ({k: v for k, v in run.items() if v} for run in records(runs_df))
    assert first == {
        "run_id": 1,
        "memory_setting": 512,
        "iteration": 2,
        "run_no": 3,
        "version": "0.5",
        "cpu_type": "X",
        "cpu_model": "7",
        "round_trip_time": Decimal("12.34"),
        "cpu_user_delta": 4,
        "payload": {"calcs": "40", "name": "a;b"},
        "extras": {"own": "1"},
    }
    assert second == {
        "run_id": 2,
        "thread_id": run_table.UNKNOWN_THREAD,
        "boot_time": 9,
        "payload": {"calcs": "5"},
        "extras": {"threadID": "2"},
    }


def test_runs_without_thread_or_run_number_stay_distinct_and_keep_latency(
    spark, output
):
    forked_body = (
        '{"version": 1, "runtime": 100, "callStartTime": 10.5, "callEndTime": 10.75}'
    )
    body_with_ids = '{"version": 1, "threadID": 0, "runID": 0}'
    upserts.upsert_runs(
        run_table.files_to_runs(
            make_run_files(spark, forked_body, body_with_ids, forked_body)
        ),
        output,
    )
    stored_df = upserts.run_store(spark, output).table("runs")
    assert collect_tuples(
        stored_df, "run_id", "thread_id", "run_no", "round_trip_time"
    ) == [
        (1, -1, 0, 250),
        (2, 0, 0, None),
        (3, -1, 1, 250),
    ]


def test_run_table_matches_normalised_records(spark, data_folder):
    tables_dir = str(data_folder / "sf0.01")
    common_cols = ["lang", "newcontainer", "function_memory", "boot_time", "start_time"]
    runs_df = queries.build_run_table(spark, tables_dir).filter("version IS NOT NULL")
    normalised_df = queries.normalise_run_records(spark, tables_dir)
    assert collect_tuples(runs_df, "run_id", *common_cols) == collect_tuples(
        normalised_df, "file_id", *common_cols
    )


def test_imported_tables_load_independently_and_reimport_overwrites(
    spark, tmp_path, output
):
    files = {
        "one-a/1.json": '{"cpuIOWait": 1, "note": null}',
        "one-a/2.json": '{"cpuIowait": 2}',
        "two/1.json": '{"other": 3}',
    }
    write_files(tmp_path / "first", files)
    experiments_df = table(spark, "experiments")
    folders.import_folder_tree(spark, f"{tmp_path}/first", experiments_df, output)
    loaded_df = folders.load_imported_table(spark, output, "one_a")
    assert loaded_df.columns == ["cpuIOWait", "cpuIowait", "note"]
    assert collect_tuples(loaded_df) == [(None, "2", None), ("1", None, None)]
    filled_df = folders.load_imported_table(spark, output, "one_a", fill_missing=True)
    assert collect_tuples(filled_df) == [
        ("-999999999999", "2", "-999999999999"),
        ("1", "-999999999999", None),
    ]

    write_files(tmp_path / "second", {"two/1.json": '{"other": 4}'})
    folders.import_folder_tree(spark, f"{tmp_path}/second", experiments_df, output)
    assert folders.load_imported_table(spark, output, "one_a").isEmpty()
    assert collect_tuples(folders.load_imported_table(spark, output, "two")) == [("4",)]


def test_loads_notebook_experiment_with_tags(spark, tmp_path, output):
    run = {
        "runtime": 100.5,
        "callStartTime": 10.25,
        "callEndTime": 10.5,
        "team": "old",
        "own": 1,
    }
    write_files(
        tmp_path / "functions/f/experiments/e",
        {"a.json": json.dumps(run), "b.json": "{"},
    )
    load_args = [spark, str(tmp_path), "f", "e", output]
    (tagged,) = records(
        folders.load_notebook_experiment(*load_args, tags={"team": "new"})
    )
    assert (tagged["function_name"], tagged["experiment_name"], tagged["team"]) == (
        "f",
        "e",
        "new",
    )
    assert (tagged["latency"], tagged["attributes"]["own"]) == (Decimal("149.5"), "1")
    unreadable_df = read_routed(Folder(spark, output).current(), "unreadable")
    assert collect_tuples(unreadable_df, "file_name") == [("b.json",)]
    assert collect_tuples(folders.load_notebook_experiment(*load_args), "team") == [
        ("old",)
    ]


def test_upsert_handles_overlapping_and_out_of_order_batches(spark, output):
    shared_key = {"run_no": 0}
    runs_df = table(
        spark,
        "runs",
        shared_key,
        shared_key | {"uuid": "a"},
        shared_key | {"extras": {"try": "3"}},
        {"version": None},
    )
    for run_ids in ([3, 4], [1, 3], [1, 2, 4]):
        upserts.upsert_runs(runs_df.filter(runs_df.run_id.isin(run_ids)), output)
    store = upserts.run_store(spark, output)
    expected_run = records(runs_df)[2] | {"deliveries": 3, "first_received": at(1)}
    assert records(store.table("runs")) == [expected_run]
    assert collect_tuples(store.table("failed"), "run_id") == [(4,)]


def test_malformed_copy_does_not_overwrite_result_file(spark, output):
    bodies = {"old": '{"n": 1}', "new": '{"n": 2}', "newest": "{"}
    copies = (
        {"folder": name, "file_name": "run.json", "body": body}
        for name, body in bodies.items()
    )
    files_df = table(spark, "run_files", *copies)
    for name in ("new", "newest", "old", "newest", "new"):
        upserts.merge_result_files(files_df.filter(files_df.folder == name), output)
    store = upserts.result_store(spark, output)
    assert collect_tuples(store.table("files"), "body", "copies") == [('{"n": 2}', 2)]
    assert collect_tuples(store.table("skipped")) == [(1, "newest", 1)]
