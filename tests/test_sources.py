"""Tests for reading source files from disk."""

import json

import pytest
from pyspark.errors import PySparkException

from runsheet.sources import files, tables
from runsheet.sources.settings import read_experiment_files
from tests.support import collect_dict, records, setting, collect_tuples, write_files


def test_read_run_folders_preserves_folder_name_and_file_contents(spark, tmp_path):
    file_contents = {
        "a b+c/run.json": "{\n}\n",
        "a b+c/old/run.json": "1",
        "é/notes.txt": "x",
        "_f/.e": "",
    }
    write_files(tmp_path, file_contents)
    run_files_df = files.read_run_folders(spark, f"{tmp_path}/*", "runner")
    assert collect_tuples(run_files_df, "folder", "file_name", "body") == [
        ("_f", ".e", ""),
        ("a b+c", "old/run.json", "1"),
        ("a b+c", "run.json", "{\n}\n"),
        ("é", "notes.txt", "x"),
    ]


@pytest.mark.usefixtures("any_group_size")
def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    long_text = "\r\n".join(f"line {n}" for n in range(1, 501))
    file_contents = {
        "a b+c%.csv": long_text,
        "_more/short.csv": "line 1\r\nline 2",
        "_a=1": "line 1\n",
    }
    write_files(tmp_path, file_contents)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700):
        lines = records(files.read_order_files(spark, str(tmp_path)))
    assert len(lines) == 503
    assert all(row["line"] == f"line {row['line_no']}" for row in lines)
    assert {row["file_name"] for row in lines} == set(file_contents)


@pytest.mark.parametrize(("parts", "shuffled"), [(1, True), (3, False)])
def test_table_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, tmp_path, monkeypatch, capsys, parts, shuffled
):
    monkeypatch.setattr(tables, "SMALLEST_SPLIT_BYTES", 1)
    call_log_df = tables.conform_to_schema(
        spark.range(0, 30, numPartitions=parts), "call_log"
    )
    call_log_df.write.parquet(f"{tmp_path}/call_log.parquet")
    tables.read_repartitioned(spark, str(tmp_path), "call_log").explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled


def test_payload_files_are_ordered_by_name(spark, tmp_path):
    write_files(tmp_path, {"b.json": '{"n": 1.50}', "a.json": "cut {", "c.txt": "{}"})
    payloads_df = files.read_payload_folder(spark, str(tmp_path))
    assert collect_dict(payloads_df, "payload_id", "body") == {
        1: None,
        2: {"n": "1.50"},
    }


def test_experiment_files_are_parsed_into_settings_and_payloads(spark, tmp_path):
    settings = {
        "runs": 50,
        "threads": 5,
        "memorySettings": [256, 512],
        "parentPayload": {"name": "Ada", "loops": 3},
        "payloads": [{"calcs": 10}, {}],
        "ignoreByGroup": {"vmID": ["vmID"]},
        "invalidators": {"successful": False},
        "combineSheets": True,
    }
    write_files(
        tmp_path,
        {"sweep.json": json.dumps(settings), "bare.json": '{"ignoreByGroup": []}'},
    )
    experiments_df, payloads_df = read_experiment_files(
        spark, str(tmp_path), {"threads": 2}
    )
    bare_experiment, sweep_experiment = (
        {name: value for name, value in row.items() if value is not None}
        for row in records(experiments_df.drop("started_at", "function_names"))
    )
    assert bare_experiment == {"experiment_id": 0, "name": "bare", "threads": 2}
    assert sweep_experiment == {
        "experiment_id": 1,
        "name": "sweep",
        "total_runs": 50,
        "threads": 2,
        "memory_settings": [256, 512],
        "parent_payload": {"name": "Ada", "loops": "3"},
        "ignore_by_group": {"vmID": ["vmID"]},
        "invalidators": {"successful": "false"},
        "combine_sheets": True,
    }
    assert collect_tuples(payloads_df) == [
        (0, 1, "list", {"calcs": "10"}),
        (1, 1, "list", {}),
    ]


def test_malformed_experiment_file_error_includes_file_name(spark, tmp_path):
    write_files(tmp_path, {"broken.json": '{"runs": 5,}'})
    with pytest.raises(PySparkException, match="broken.json is not a JSON object"):
        read_experiment_files(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["./bodies/", "{}/bodies"])
def test_experiment_payload_folder_is_read_from_relative_or_absolute_path(
    spark, tmp_path, folder
):
    settings_json = json.dumps({"payloadFolder": folder.format(tmp_path)})
    write_files(
        tmp_path,
        {
            "trial.json": settings_json,
            "bodies/_a.json": '{"n": 1}',
            "bodies/b.json": "",
        },
    )
    _, payloads_df = read_experiment_files(spark, f"{tmp_path}/trial.json")
    assert collect_tuples(payloads_df) == [
        (1, 0, "folder", {"n": "1"}),
        (2, 0, "folder", None),
    ]
