"""Tests for the output files and rerun behaviour of the report jobs."""

import csv
import hashlib
import os
from decimal import Decimal
from pathlib import Path

import pytest

from runsheet.reports import buckets, exports, folders, iterations, raw, sections
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import read_by_key, read_named
from runsheet.sinks.plain import read_plain
from runsheet.sinks.stores import Store
from runsheet.sources.tables import read_table
from tests.support import (
    collect_dict,
    read_folder_lines,
    records,
    snapshot_files,
    table,
    collect_tuples,
    write_files,
)


@pytest.fixture
def experiments(spark):
    settings = {
        "iterations": 2,
        "combine_sheets": True,
        "output_groups": ["zAll", "newcontainer"],
        "output_raw_of_group": ["newcontainer"],
        "ignore_from_all": ["version"],
        "remove_duplicate_containers": True,
    }
    return table(spark, "experiments", settings)


@pytest.fixture
def runs(spark):
    return table(
        spark,
        "runs",
        {"uuid": "a", "vm_id": "h", "newcontainer": 10, "runtime": 30},
        {"uuid": "a", "vm_id": "h", "newcontainer": 9, "extras": {"message": "a,b\nc"}},
        {"uuid": "b", "vm_id": "h", "newcontainer": 1, "runtime": 10, "iteration": 1},
        {"version": None},
    )


def test_iteration_reports_retain_removed_runs_and_previous_editions(
    spark, runs, experiments, output
):
    report_df = iterations.write_iteration_reports(runs, experiments, output)
    edition = Folder(spark, output).current()
    assert collect_dict(read_plain(edition / "raw"), "run_id", "kept") == {
        1: True,
        2: False,
        3: True,
    }
    assert collect_tuples(read_by_key(edition / "counts")) == [
        (1, 0, 0, 2, 1),
        (1, 0, 1, 1, 0),
    ]
    assert records(read_by_key(edition / "categories")) == records(report_df)
    section_df = read_by_key(
        edition / "categories", experiment_id=1, iteration=1, category="zAll"
    )
    assert collect_tuples(section_df, "uses", "avg_runtime") == [(1, Decimal(10))]

    files_before = snapshot_files(edition)
    iterations.write_iteration_reports(runs.limit(1), experiments, output)
    assert Folder(spark, output).last_edition_number() == 2
    assert snapshot_files(edition) == files_before


def test_restart_writes_only_missing_outputs(
    spark, runs, experiments, output, monkeypatch
):
    original_write_keyed = iterations.write_keyed

    def interrupt_after_counts(df, *args, **kwargs):
        original_write_keyed(df, *args, **kwargs)
        if "removed" in df.columns:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(iterations, "write_keyed", interrupt_after_counts)
        iterations.write_iteration_reports(runs, experiments, output)
    folder = Folder(spark, output)
    assert folder.last_edition_number() == 0
    (staging_name,) = os.listdir(output)
    completed_files = snapshot_files(folder / staging_name / "categories")

    iterations.write_iteration_reports(runs, experiments, output)
    assert os.listdir(output) == ["00000001"]
    assert snapshot_files(folder.current() / "categories") == completed_files
    assert read_by_key(folder.current() / "counts").count() == 2


def test_combined_reports_store_runs_from_all_iterations(
    spark, runs, experiments, output
):
    report_df = iterations.write_combined_reports(runs, experiments, output)
    edition = Folder(spark, output).current()
    hosts = collect_dict(read_plain(edition / "raw"), "run_id", "vm_iteration")
    assert hosts == {1: "h[0]", 2: "h[0]", 3: "h[1]"}
    written_df = read_by_key(edition / "categories", experiment_id=1, memory_setting=0)
    assert records(written_df) == records(report_df)


def test_raw_results_are_exported_as_csv_with_headers_and_as_json(spark, runs, output):
    raw.export_raw_results(runs, output)
    edition = Folder(spark, output).current()
    lines = [
        line.replace("-999999999999", "?")
        for line in read_folder_lines(edition / "csv")
    ]
    header = "1_run_id,2_thread_id,cpuType,latency,message,newcontainer,roundTripTime,runtime,uuid"
    assert lines == [
        f"1,0,0,0,{header}",
        "1,0,0,1,1,0,?,?,?,10,?,30,a",
        "1,0,0,2,2,0,?,?,a;b\\nc,9,?,?,a",
        f"1,0,1,0,{header}",
        "1,0,1,1,3,0,?,?,?,1,?,10,b",
    ]
    assert records(read_plain(edition / "json", "json")) == records(
        runs.filter("run_id < 4")
    )


def test_write_runs_by_group_writes_full_records_in_order(
    spark, runs, experiments, output
):
    raw.write_runs_by_group(runs, experiments, output)
    runs_folder = Folder(spark, output).current() / "runs"
    part_paths = sorted(map(str, Path(runs_folder.path).rglob("part-*")))
    assert [
        row.run_id for path in part_paths for row in spark.read.parquet(path).collect()
    ] == [2, 1, 3]
    group_df = read_by_key(
        runs_folder, experiment_id=1, iteration=0, category="newcontainer", value="9"
    )
    assert records(group_df.select(*runs.columns)) == records(runs.filter("run_id = 2"))


def test_compiles_folder_reports_from_run_files(spark, experiments, tmp_path, output):
    # Synthetic run files, one of which is truncated.
    files = {
        "a.json": '{\n  "version": 1,\n  "newcontainer": 1,\n  "ms": 2.5,\n  "list": [1, 2]\n}',
        "b.json": '{"newcontainer": "1", "Ms": 4}',
        "cut.json": '{"newcontainer": ',
        "notes.txt": "{}",
        "old/c.json": '{"newcontainer": 0}',
    }
    write_files(tmp_path / "trial", files)
    report_df = folders.compile_folder_reports(
        spark, f"{tmp_path}/trial", experiments, output, 1
    )
    amounts = collect_dict(report_df, "attribute", "amount")
    assert amounts == {"Ms": 2, "ms": Decimal("1.25"), "newcontainer": 1}
    edition = Folder(spark, output).current()
    assert records(read_by_key(edition / "categories")) == records(report_df)
    assert collect_tuples(read_plain(edition / "counts", "csv")) == [(1, "trial", 2, 1)]
    header, *rows = (
        line.split(",", 3)[3] for line in read_folder_lines(edition / "raw")
    )
    assert header == "Ms,list,ms,newcontainer"
    assert sorted(row.replace("-999999999999", "?") for row in rows) == [
        "4,?,?,1",
        "?,[1;2],2.5,1",
    ]


def test_repeated_bucket_pulls_count_each_object_once(spark, tmp_path, output):
    bucket = tmp_path / "drop"
    write_files(bucket, {"a.json": '{"runtime": 1}', "broken.json": "{"})
    buckets.pull_bucket(spark, str(bucket), output)
    write_files(bucket, {"b.json": '{"runtime": "2"}'})
    report_df = buckets.pull_bucket(spark, str(bucket), output)

    assert collect_tuples(report_df, "folder", "uses", "avg_runtime") == [
        ("drop", 2, Decimal("1.5"))
    ]
    stored_objects = collect_dict(
        Store(spark, f"{output}/pulled").table("objects"), "file_name", "body"
    )
    assert stored_objects == {file.name: file.read_text() for file in bucket.iterdir()}
    edition = Folder(spark, f"{output}/reports").current()
    assert collect_tuples(read_plain(edition / "counts", "csv")) == [("drop", 2, 1)]
    assert collect_tuples(
        read_named(edition / "categories", "folder", "drop"), "uses"
    ) == [("2",)]


def test_split_reports_skips_already_processed_reports(spark, output):
    first_report = {"body": "Raw:\r\na,b\r\n1,2\r\nremark"}
    second_report = {"body": "Raw:\nc,d"}
    sections.split_reports(table(spark, "reports", first_report), output)
    files_before = snapshot_files(Folder(spark, output).edition(1))
    lines_df = sections.split_reports(
        table(spark, "reports", first_report, second_report), output
    )

    assert lines_df.count() == 3
    assert snapshot_files(Folder(spark, output).edition(1)) == files_before
    assert collect_tuples(
        read_by_key(Folder(spark, output).current() / "sections"), "report_id"
    ) == [(2,)]
    section_df = sections.read_section(spark, output, 1, "Raw")
    assert collect_dict(section_df, "line_no", "line") == {1: "a,b", 2: "1,2"}
    with pytest.raises(KeyError):
        sections.read_section(spark, output, 3, "Raw")


def test_restart_with_different_input_recomputes_output(
    spark, runs, experiments, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(iterations, "sheet_categories", lambda _: 1 / 0)
        iterations.write_iteration_reports(
            runs.filter("iteration = 0"), experiments, output
        )
    report_df = iterations.write_iteration_reports(runs, experiments, output)
    assert set(collect_tuples(report_df, "iteration")) == {(0,), (1,)}


def test_pull_bucket_counts_hidden_empty_and_modified_objects_once(
    spark, tmp_path, output
):
    run_json = '{"runtime": 2}'
    write_files(
        tmp_path / "drop",
        {
            "a.json": run_json,
            "_b.json": run_json,
            ".c.json": run_json,
            "empty.json": "",
        },
    )
    buckets.pull_bucket(spark, f"{tmp_path}/drop", output)
    write_files(tmp_path / "drop", {"a.json": '{"runtime": 5}'})
    report_df = buckets.pull_bucket(spark, f"{tmp_path}/drop", output)
    assert collect_tuples(report_df, "uses", "avg_runtime") == [(3, Decimal(3))]
    counts_df = read_plain(
        Folder(spark, f"{output}/reports").current() / "counts", "csv"
    )
    assert collect_tuples(counts_df) == [("drop", 3, 1)]


def test_container_deduplication_keeps_earliest_file(spark, tmp_path, output):
    file_names = [f"{letter}.json" for letter in "abcdefgh"]
    write_files(
        tmp_path / "in",
        {name: f'{{"uuid": "u", "n": {n}}}' for n, name in enumerate(file_names)},
    )
    for name in ("f.json", "g.json"):
        os.utime(tmp_path / "in" / name, (0, 0))
    settings = {
        "experiment_id": 0,
        "output_groups": ["uuid"],
        "remove_duplicate_containers": True,
    }
    report_df = folders.compile_folder_reports(
        spark, f"{tmp_path}/in", table(spark, "experiments", settings), output
    )
    assert collect_tuples(report_df, "uses", "amount") == [(1, Decimal(5))]


def test_folder_report_sums_large_numbers_and_raises_on_overflow(spark, output):
    experiments_df = table(
        spark, "experiments", {"output_groups": ["g"], "show_as_sum": ["n"]}
    )

    def compute_report_sum(*numbers):
        files_df = table(
            spark, "run_files", *({"body": f'{{"g": "x", "n": {n}}}'} for n in numbers)
        )
        return collect_tuples(
            folders.write_folder_reports(files_df, experiments_df, output), "amount"
        )

    assert compute_report_sum(10**23, 2, 10**31) == [(10**31 + 10**23 + 2,)]
    with pytest.raises(Exception, match="too large for a report"):
        compute_report_sum(10**32)


def test_exported_sections_are_plain_csv_and_are_not_overwritten(spark, output):
    # The section names are synthetic path traversal attempts.
    body = "../../Raw:\r\nb,é\n2,x\nremark\n1,y,z\n\n/empty\n\n\n.hidden\na,b"
    reports_df = table(
        spark, "reports", {"body": body, "file_name": "../r.csv"}, {"body": body}
    )
    manifest = records(exports.export_reports(reports_df, output, [1]))
    assert [
        (row["section"], row["header"], row["data_rows"], row["ragged_rows"])
        for row in manifest
    ] == [
        ("", "a,b", 0, 0),
        ("../../Raw", "b,é", 2, 1),
    ]
    path = Path(manifest[1]["path"].removeprefix("file:"))
    content = path.read_bytes()
    assert path.resolve().parents[1] == Path(output) and path.suffix == ".csv"
    assert list(csv.reader(content.decode().splitlines())) == [
        ["b", "é"],
        ["2", "x"],
        ["1", "y", "z"],
    ]
    assert (manifest[1]["bytes"], manifest[1]["checksum"]) == (
        15,
        hashlib.sha256(content).hexdigest(),
    )

    updated_reports_df = table(
        spark,
        "reports",
        {"body": "../../Raw\nnew,text", "file_name": "../r.csv"},
        {"body": "None\n"},
    )
    assert collect_tuples(
        exports.export_reports(updated_reports_df, output), "report_id", "bytes"
    ) == [
        (1, 4),
        (1, 15),
        (2, 0),
    ]
    assert path.read_bytes() == content
    section_df = exports.load_exported_section(spark, output, 1, "../../Raw")
    assert (section_df.columns, section_df.collect()) == (
        ["b", "é"],
        [("2", "x"), ("1", "y,z")],
    )


def test_exported_files_match_python_reference_split(spark, disturbed_tables, output):
    reports_df = read_table(spark, disturbed_tables, "reports")
    expected = {}
    for report_id, body in collect_tuples(reports_df, "report_id", "body"):
        for section_text in (body or "").replace("\r\n", "\n").split("\n\n"):
            title, *lines = section_text.split("\n")
            if lines:
                csv_text = "".join(f"{line}\n" for line in lines if "," in line)
                expected[report_id, title.replace(":", "")] = csv_text.encode()
    manifest = collect_tuples(
        exports.export_reports(reports_df, output), "report_id", "section", "path"
    )
    assert {
        row[:2]: Path(row[2].removeprefix("file:")).read_bytes() for row in manifest
    } == expected


def test_read_section_returns_latest_report_version(spark, output):
    for line in ("old,1", "new,2"):
        sections.split_reports(
            table(spark, "reports", {"body": f"Raw\n{line}"}), output
        )
    assert collect_tuples(sections.read_section(spark, output, 1, "Raw"), "line") == [
        ("new,2",)
    ]
