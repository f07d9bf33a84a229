"""Test the streaming queries against hand-calculated results."""

from decimal import Decimal

from tests.support import START_TIME, at
from tests.worked import rows

RUNS = rows(
    "received_at experiment_id uuid container_id newcontainer runtime vm_id",
    (at(9), 1, "a", None, 1, 10, "g"),
    (at(5), 1, "a", None, 0, None, None),
    (at(5), 1, "a", None, 0, 1, "h"),
    (at(7), 2, None, "a", 1, 4, "h"),
    round_trip_time=Decimal("10.25"),
) + [{"version": None, "uuid": "a", "received_at": at(20)}]


def test_first_container_use(query):
    assert query("stream_first_container_use", runs=RUNS) == [
        (1, 0, 0, "a", 2, at(5), 0, None, 2)
    ]


def test_container_registry(query):
    assert query("stream_container_registry", runs=RUNS) == [
        ("a", 4, 2, at(5), at(9), 1, None, None, True)
    ]


def test_category_report(query):
    runs = [*RUNS[:3], {"extras": {"ok": "NO"}}]
    experiments = [{"invalidators": {"ok": "no"}}]
    assert query("stream_category_report", runs=runs, experiments=experiments) == [
        (1, "cpuType", None, 3, 1, 3.67, 3.17),
        (1, "functionMemory", None, 3, 1, 3.67, 3.17),
        (1, "newcontainer", "0", 2, 0, 0.5, 4.62),
        (1, "newcontainer", "1", 1, 1, 10, 0.25),
        (1, "zAll", "Final Results:", 3, 1, 3.67, 3.17),
    ]


def test_experiment_progress(query):
    experiments = [{"total_runs": 12, "function_names": ["f", "g"]}]
    assert query("stream_experiment_progress", runs=RUNS, experiments=experiments) == [
        (1, 0, 0, 3, 1, 24, 12, at(20)),
        (2, 0, 0, 1, 0, None, None, at(7)),
    ]


def test_hourly_function_health(query):
    midnight_ms = int(START_TIME.timestamp()) * 1000
    runs = rows(
        "start_time received_at newcontainer runtime",
        (midnight_ms, at(600), 1, 3),
        (midnight_ms + 3_599_999, at(4200), 0, None),
        (None, at(3600), None, None),
        function_name="f",
        round_trip_time=Decimal(10),
    )
    assert query("stream_hourly_function_health", runs=runs) == [
        ("f", at(0), 2, 1, 1, 3, 7),
        ("f", at(3600), 1, 0, 0, None, None),
    ]


def test_workflow_completion(query):
    runs = rows(
        "run_no stage runtime", (0, 1, 5), (0, 0, None), (0, 1, 7), (1, 1, 3), (1, 2, 9)
    )
    experiments = [{"function_names": ["f", "g"]}]
    assert query("stream_workflow_completion", runs=runs, experiments=experiments) == [
        (1, 0, 0, 0, 0, 2, [], True, 7, at(2)),
        (1, 0, 0, 0, 1, 1, [0], False, 3, None),
    ]
