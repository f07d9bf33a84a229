"""Test the inspection queries against hand-calculated results. Corrupt snapshots are synthetic."""

from runsheet.ingest.run_table import files_to_runs
from runsheet.inspection.invocations import write_invocation_records
from runsheet.sources.files import read_run_lines
from tests.support import records, table
from tests.worked import rows

X86_CPUINFO_TEMPLATE = "processor: 0\nmodel\t: 63\nmodel name : X\nflags : {}\nbugs :\npower management:\n\n"
ARM_CPUINFO_TEMPLATE = (
    "processor: 0\nFeatures : fp aes\nModel : {}\nCPU revision : 1\n\n"
)
CPUINFO_ROWS = rows(
    "probe_id poll_no text",
    (
        1,
        0,
        X86_CPUINFO_TEMPLATE.format("sse sse avx")
        + X86_CPUINFO_TEMPLATE.format("sse")
        + "processor: 2\nflags: cut",
    ),
    (1, 1, ARM_CPUINFO_TEMPLATE.format("too late")),
    *[
        (
            2,
            0,
            ARM_CPUINFO_TEMPLATE.format("first") + ARM_CPUINFO_TEMPLATE.format("last"),
        )
    ]
    * 2,
    (3, 0, "processor: 0\nmodel name: cut off"),
    kind="cpuinfo",
)


def stat(user_ticks: int, kernel_ticks: int = 0) -> str:
    return f"cpu  {user_ticks} 0 {kernel_ticks} 50 0 0 0 7\n"


def build_lambda_env(memory: str) -> dict:
    return {
        "AWS_LAMBDA_LOG_STREAM_NAME": "log",
        "AWS_LAMBDA_FUNCTION_MEMORY_SIZE": memory,
    }


def test_invocation_time_spans(query):
    probes = rows(
        "start_time inspected_time work_done_time end_time marks",
        (100, 110, 160, 200, {"a": 125, "lost": None}),
        (100, None, 95, 90, None),
    )
    assert query("invocation_time_spans", probes=probes) == [
        (1, "frameworkRuntime", 10, 0.1),
        (1, "frameworkRuntimeDeltas", 40, 0.4),
        (1, "mark.a", 25, 0.25),
        (1, "runtime", 100, 1),
        (1, "userRuntime", 50, 0.5),
        (2, "frameworkRuntimeDeltas", -5, None),
        (2, "runtime", -10, None),
    ]


def test_page_fault_deltas(query):
    snapshots = rows(
        "probe_id poll_no text",
        (1, 0, "pgfault 1"),
        (1, 1, "pgfault 10\npgmajfault 3\npgfault 99"),
        (1, 2, "pgmajfault 2\npgfault 25"),
        *[(2, 0, "pgfault 5\npgmajfault 0")] * 2,
        (9, 0, "pgfault 5\npgmajfault 0"),
        kind="vmstat",
    )
    assert query("page_fault_deltas", probes=[{}] * 3, proc_snapshots=snapshots) == [
        (1, "ok", 10, 3, 15, -1),
        (2, "one_reading", 5, 0, None, None),
        (3, "no_reading", None, None, None, None),
    ]


def test_cpu_core_facts(query):
    assert query("cpu_core_facts", proc_snapshots=CPUINFO_ROWS) == [
        (1, "x86", "X", "63", 3, 3, 0),
        (2, "arm64", None, "last", 2, 2, 0),
    ]


def test_cpu_core_records(query):
    assert query("cpu_core_records", proc_snapshots=CPUINFO_ROWS) == [
        (1, 0, "X", "63", None, None, None, ["sse", "sse", "avx"], []),
        (1, 1, "X", "63", None, None, None, ["sse"], []),
        (2, 0, None, None, None, None, None, ["fp", "aes"], []),
        (2, 1, None, None, None, None, None, ["fp", "aes"], []),
    ]


def test_cpu_flag_inventory(query):
    assert query("cpu_flag_inventory", proc_snapshots=CPUINFO_ROWS) == [
        (None, None, "aes", 2, 1),
        (None, None, "fp", 2, 1),
        ("X", "63", "avx", 1, 1),
        ("X", "63", "sse", 2, 1),
    ]


def test_complete_invocation_records(query):
    probes = rows(
        "work_done_time env marks",
        (20_000, build_lambda_env("112"), {"b": 7, "a": 9, "lost": None}),
        (10, build_lambda_env("1792000000"), None),
        (10, build_lambda_env("lots"), {}),
        (0, build_lambda_env("128"), {}),
        (-10, build_lambda_env("1792000000"), {}),
        inspected_time=0,
    )
    ticks_by_probe = {1: 1, 2: 1_000_000, 3: 1, 4: 1, 5: -500_000}
    polls = [
        row
        for probe_id, ticks in ticks_by_probe.items()
        for row in [(probe_id, 0, stat(0)), (probe_id, 1, stat(ticks))]
    ]
    snapshots = CPUINFO_ROWS + rows("probe_id poll_no text", *polls, kind="stat")
    result = query(
        "complete_invocation_records", probes=probes, proc_snapshots=snapshots
    )
    assert [row[2:] for row in result] == [
        ("x86", "63", 20_000, ["a=9", "b=7"], 0.062, 0.0, 128),
        ("arm64", "last", 10, [], 1_000_000, 1_000_000, 612),
        ("x86", None, 10, [], None, None, None),
        (None, None, 0, [], None, None, None),
        (None, None, -10, [], 1_000_000, 500_000, 278),
    ]


def test_written_records_load_as_successful_runs(spark, output):
    probe = {
        "lang": "java",
        "end_time": 50,
        "marks": {"step": 7, "runtime": 8},
        "env": build_lambda_env("1"),
    }
    snapshots_df = table(
        spark, "proc_snapshots", *rows("text", (stat(1),), (stat(4),), kind="stat")
    )
    write_invocation_records(table(spark, "probes", probe), snapshots_df, output)
    (run,) = records(files_to_runs(read_run_lines(spark, f"{output}/00000001/records")))
    assert run["version"] and (run["runtime"], run["cpu_user_delta"]) == (50, 3)
    expected = {
        "step": "7",
        "mark.runtime": "8",
        "RecommendationError": "no user runtime",
    }
    assert expected.items() <= run["extras"].items()
