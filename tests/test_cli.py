"""Test the CLI commands end to end, from input files to output files."""

import json

import pytest

from runsheet import catalog
from runsheet.cli import main
from runsheet.execution.experiments import load_recorded_runs
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import named_folder
from runsheet.sinks.plain import read_plain
from tests.support import (
    read_folder_lines,
    make_order_line,
    collect_tuples,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def files(tmp_path):
    settings = {
        "runs": 4,
        "threads": 2,
        "parentPayload": {"n": 1},
        "payloads": [{"n": 2}, {}],
        "passPayloads": True,
        "transitions": {"result": "n"},
        "outputGroups": ["3_pipeline_stage", "lang"],
        "showAsList": ["result"],
    }
    contents = {
        "trial.json": json.dumps(settings),
        "tripling.py": "def triple(payload):\n    return 3 * int(payload['n'])\n",
        "history/f-trial-256MBs-run0/a.json": '{"version": 1, "lang": "java", "runtime": 5}',
        "history/f-trial-256MBs-run0/b.json": '{"version": 1, "lang": "java", "runtime": 6}',
        "old/report.csv": "Raw:\nleft,right",
        "calls.log": "a,30,20,10,900,1,X,h\n",
        "containers.txt": '"a"\n',
        "orders/may.csv": make_order_line(),
    }
    write_files(tmp_path, contents)
    return tmp_path


def test_list_prints_all_query_names(capsys):
    main(["list"])
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert names == list(catalog.queries())


def test_run_executes_workflow_and_writes_report(spark, files, output, monkeypatch):
    monkeypatch.syspath_prepend(files)
    stage_args = ["--function", "tripling:triple"] * 2
    main(
        [
            "run",
            f"{files}/trial.json",
            output,
            *stage_args,
            "--override",
            "memorySettings=[512]",
        ]
    )
    current_version = Folder(spark, f"{output}/reports").current()
    report = "\n".join(
        read_folder_lines(named_folder(current_version, "report", "0-512MBs-run0"))
    )
    assert "Successful Runs: 8" in report
    assert "0,result,3\n0,result,6\n1,result,18\n1,result,9" in report


def test_run_supports_per_stage_settings(spark, files, output, monkeypatch):
    monkeypatch.syspath_prepend(files)
    write_files(
        files,
        {"later.json": '{"payloadFolder": "more"}', "more/one.json": '{"n": 100}'},
    )
    stage_args = ["--function", "tripling:triple"] * 3 + [
        "--stage-settings",
        f"{files}/later.json",
    ] * 2
    override_args = [
        "--override",
        "passPayloads[2]=true",
        "--override",
        'transitions={"result": "n"}',
    ]
    main(["run", f"{files}/trial.json", output, *stage_args, *override_args])
    results = set(
        collect_tuples(load_recorded_runs(spark, output), "stage", "extras.result")
    )
    assert results == {(0, "3"), (0, "6"), (1, "300"), (2, "900")}


def test_run_rejects_invalid_experiment(files, output):
    with pytest.raises(ValueError, match="threads_exceed_runs"):
        main(
            [
                "run",
                f"{files}/trial.json",
                output,
                "--script",
                "cat",
                "--override",
                "threads=5",
            ]
        )


def test_report_writes_text_report_for_run_folder(spark, files, output):
    main(["report", f"{files}/history/*", f"{files}/trial.json", output])
    assert read_folder_lines(Folder(spark, output).current())[-3:] == [
        "lang,uses,avg_runtime,avg_version",
        "java,2,5.50,1.00",
        "Total number of unique langs: 1",
    ]


def test_tabulated_folders_can_be_queried(spark, files, output):
    write_files(
        files, {"history/g-other-256MBs-run0/a.json": '{"version": 1, "runtime": 70}'}
    )
    main(
        [
            "tabulate",
            f"{files}/history/*",
            f"{files}/tables",
            "--settings",
            f"{files}/trial.json",
        ]
    )
    main(
        ["query", "runtime_statistics", f"{files}/tables/00000001", "--output", output]
    )
    result_df = read_plain(Folder(spark, f"{output}/result").current())
    assert collect_tuples(result_df, "memory_setting", "p50") == [(256, 5.5), (256, 70)]


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("import-folders {}/history", "f_trial_256MBs_run0"),
        ("merge {}/history/*", "b.json"),
        ("pull {}/history/*", "5.50"),
        ("land {}/history/*", "java"),
        ("split {}/old", "left,right"),
        ("export {}/old/report.csv", "left,right"),
        (
            "infrastructure --saved-containers {0}/containers.txt --price 50 {0}/calls.log",
            "3.0080",
        ),
        ("orders --strict {}/orders", "may-et.csv"),
    ],
)
def test_command_prints_result(files, output, capsys, command, printed):
    main([*command.format(files).split(), output])
    assert printed in capsys.readouterr().out
