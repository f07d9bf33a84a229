"""Tests for invocation metrics records, using synthetic, truncated system files."""

import json

from runsheet.inspection.invocations import write_invocation_records
from runsheet.sinks.folders import Folder
from tests.support import read_folder_lines, table


def test_records_include_initial_readings_deltas_and_errors(spark, output):
    environment = {"AWS_LAMBDA_LOG_STREAM_NAME": "stream", "AWS_REGION": "north"}
    probes_df = table(
        spark, "probes", {"clk_tck": 250, "end_time": 90, "env": environment}, {}
    )
    snapshots_df = table(
        spark,
        "proc_snapshots",
        {"kind": "stat", "text": "cpu  1 2 3 4 5 6 7 8 9 10\nbtime 77"},
        {"kind": "stat", "text": "cpu  2 2 3 4 5 6 7 8 9 15"},
        {"kind": "stat", "text": "cpu  99 2 3"},
        {"kind": "vmstat", "text": "pgfault 5\npgmajfault 1"},
        {"kind": "meminfo", "text": "MemTotal:  800 kB\nMemFree:  60"},
        {"kind": "cgroup", "text": "2:cpu:/sandbox-root-AbCdEf/x"},
    )
    write_invocation_records(probes_df, snapshots_df, output)
    output_records = map(
        json.loads, read_folder_lines(Folder(spark, output).current() / "records")
    )
    with_snapshots, without_snapshots = sorted(
        output_records, key=lambda record: record["probe_id"]
    )
    expected = {
        "platform": "AWS Lambda",
        "vmID": "AbCdEf",
        "runtime": 90,
        "bootTime": 77,
        "cpuUser": 4,
        "cpuUserDelta": 4,
        "cpuGuestNiceDelta": 20,
        "totalMemory": 800,
        "pageFaults": 5,
        "MemoryDeltaError": "no second memory reading",
    }
    assert expected.items() <= with_snapshots.items()
    assert not {"CPUDeltaError", "freeMemory"} & set(with_snapshots)
    assert without_snapshots["CPUDeltaError"] == "no first CPU reading"
