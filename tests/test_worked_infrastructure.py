"""Test the infrastructure queries against hand-calculated results."""

from datetime import UTC, date, datetime
from decimal import Decimal

from tests.support import at
from tests.worked import rows

SHARED_HOST_RUNS = rows(
    "experiment_id uuid container_id vm_id",
    (2, "a", None, "g"),
    (1, "a", None, "g"),
    (1, "a", None, "h"),
    (3, "", "a", "h"),
    (4, "g", None, ""),
    (5, None, None, None),
)
CONTAINER_REUSE_RUNS = rows(
    "uuid start_time end_time newcontainer runtime",
    ("a", 0, 100, 1, 5),
    ("a", 0, 999, 0, 5),
    ("a", 90, 200, 1, 6),
    ("a", 60_199, 70_000, None, None),
    ("a", 130_000, 130_000, 0, 8),
    ("", 5, 6, 1, 5),
    round_trip_time=Decimal(10),
)


def test_boot_time_host_report(query):
    lines = [
        "a,30,20,10,1743379100,1,X,null",
        "b,31,21,10,1743379100,1,Y,null",
        "a,5,4,1,1743379000,0,X,h",
    ]
    assert query(
        "boot_time_host_report",
        call_log=[{"line": line} for line in [*lines, "torn,1"]],
    ) == [
        (1, "1743379000", "X", 200, 1, 0, 5, 5, 4, 1, 0.25),
        (1, "1743379100", "X", 100, 2, 2, 61, 30, 20, 10, 0.25),
    ]


def test_cold_start_sequence(query):
    assert query("cold_start_sequence", runs=CONTAINER_REUSE_RUNS) == [
        (1, "a", 1, 0, True, None, True),
        (3, "a", 2, 0, False, -10, False),
        (4, "a", 3, 0, False, 59_999, None),
        (5, "a", 4, 0, False, 60_000, True),
    ]


def test_container_idle_gaps(query):
    assert query("container_idle_gaps", runs=CONTAINER_REUSE_RUNS) == [
        (None, 0, 2, 1, 59_999, 4),
        (None, 1, 1, 1, 60_000, 2),
    ]


def test_host_steal_report(query):
    runs = rows(
        "vm_id lang cpu_type uuid cpu_user_delta cpu_steal_delta",
        ("g", "python", None, "a", 60, 10),
        ("g", None, "X", "a", 1, 2),
        ("g", "java", "X", "b", None, 9),
        ("h", "java", "X", None, 0, 0),
        cpu_kernel_delta=0,
        cpu_idle_delta=0,
        cpu_iowait_delta=0,
    )
    assert query("host_steal_report", runs=runs) == [
        ("g", 2, 1, None, 15, 0.3),
        ("h", 1, 0, "X", 0, None),
    ]


def test_host_contention_profile(query):
    runs = rows(
        "uuid start_time end_time user_runtime",
        ("a", 0, 10, 4),
        ("a", 0, 99, 99),
        ("b", 0, 5, None),
        ("c", 4, 6, 7),
        ("d", 10, 11, None),
        ("e", 3, 3, 1),
        vm_id="h",
    )
    assert query("host_contention_profile", runs=runs) == [
        (None, None, 0, 1, 1, None),
        (None, None, 1, 2, 1, 4),
        (None, None, 2, 1, 1, 7),
    ]


def test_cpu_mix_by_region(query):
    runs = rows(
        "received_at cpu_type cpu_model uuid runtime",
        *[(at(0), "X", "7", "a", 4)] * 2,
        (at(1), "X", None, None, None),
        (at(86_399), None, "7", "a", 1),
        (at(86_400), "X", "7", "a", 2),
    )
    assert [row[2:] for row in query("cpu_mix_by_region", runs=runs)] == [
        (date(2025, 3, 1), None, 1, 1, 0.25, 1),
        (date(2025, 3, 1), "X", 1, 0, 0.25, None),
        (date(2025, 3, 1), "X - Model 7", 2, 1, 0.5, 4),
        (date(2025, 3, 2), "X - Model 7", 1, 1, 1, 2),
    ]


def test_concurrency_timeline(query):
    intervals = [
        (59_000, 180_000),
        (0, 59_000),
        (120_000, 120_500),
        (5, 5),
        (0, 900_001),
    ]
    result = query(
        "concurrency_timeline",
        runs=rows("start_time end_time", *intervals, function_name="f"),
    )
    assert result == [
        ("f", datetime(1970, 1, 1, 0, minute, tzinfo=UTC), *metrics)
        for minute, metrics in enumerate(
            [(2, 60_000, 1), (0, 60_000, 1), (1, 60_500, 2)]
        )
    ]


def test_recycled_infrastructure(query):
    assert query("recycled_infrastructure", runs=SHARED_HOST_RUNS) == [
        (1, 1, 1, 2, 1, 2),
        (2, 1, 0, 1, 0, 0),
        (3, 1, 1, 1, 1, 1),
        (4, 1, 0, 0, 0, 0),
        (5, 0, 0, 0, 0, 0),
    ]


def test_shared_infrastructure_pairs(query):
    assert query("shared_infrastructure_pairs", runs=SHARED_HOST_RUNS) == [
        (1, 2, 1, 1),
        (1, 3, 0, 1),
    ]


def test_shared_host_clusters(query):
    assert query("shared_host_clusters", runs=SHARED_HOST_RUNS) == [
        *((experiment_id, 1, 3, 2) for experiment_id in (1, 2, 3)),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
    ]
