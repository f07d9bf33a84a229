"""Test the analysis queries against hand-calculated results."""

from decimal import Decimal

from tests.support import at
from tests.worked import rows

FUNCTION_CONFIG = {"function_name": "f", "function_memory": 128}
# Two samples of size 2 and variance 2 whose means differ by 10 give t = 10 / sqrt(2) with
# 2 degrees of freedom, so the two-sided p-value is 1 - t / sqrt(2 + t * t).
T, P = 7.07106781, 0.01941932


def test_cold_vs_warm(query):
    runs = rows(
        "cpu_type newcontainer runtime round_trip_time",
        ("X", 1, 10, Decimal("10.01")),
        (None, 1, None, Decimal(50)),
        cpu_model="7",
    )
    overall_stats = (2, 2, 5, 0, 0)
    known_cpu_stats = (1, 1, 10, 0, 0.01)
    unknown_cpu_stats = (1, 1, 0, 0, 0)
    assert query("cold_vs_warm", runs=runs) == [
        ("all", None, None, *overall_stats),
        ("cpu", None, None, *unknown_cpu_stats),
        ("cpu", "X - Model 7", None, *known_cpu_stats),
        ("cpu_and_start", None, 1, *unknown_cpu_stats),
        ("cpu_and_start", "X - Model 7", 1, *known_cpu_stats),
        ("start", None, 1, *overall_stats),
    ]


def test_function_cost(query):
    runs = rows(
        "function_memory runtime", (500, 30_000), (500, 0), (500, -1), (None, 1000)
    )
    assert query("function_cost", runs=runs) == [
        (None, None, 1, 1000, 3.008, 0.0001, 50.14),
        (None, 500, 2, 30_000, 15, 0.0003, 125.02),
    ]


def test_memory_cpu_profile(query):
    runs = rows(
        "lang cpu_user_delta cpu_idle_delta",
        ("python", 5, None),
        (None, 2, 3),
        **FUNCTION_CONFIG,
    )
    assert query("memory_cpu_profile", runs=[*runs, {}]) == [
        ("f", 128, 2, 12.5, None, 30, None)
    ]


def test_memory_sweep_speedup(query):
    runs = rows(
        "experiment_id memory_setting runtime",
        (1, 1000, 800),
        (1, 2000, 400),
        (1, 4000, 400),
        (1, 4000, 0),
        (2, 1000, 5),
        (2, 0, 5),
    )
    assert query("memory_sweep_speedup", runs=runs) == [
        (1, 1000, 1, 800, 1, None, 13.336, False, True),
        (1, 2000, 1, 400, 2, 2, 13.336, True, False),
        (1, 4000, 1, 400, 2, 1, 26.672, False, False),
    ]


def test_recommend_memory(query):
    runs = rows(
        "function_memory cpu_user_delta user_runtime",
        (1792, 50, 100),
        (1792, 95, 100),
        (112, 0, 0),
        platform="AWS Lambda",
        lang="python",
        cpu_kernel_delta=0,
    )
    assert query("recommend_memory", runs=runs) == [
        (1, 1, 0.5, 128, 877, False),
        (2, 1, 0.95, 128, 1956, False),
        (3, None, None, None, None, True),
    ]


def test_payload_scaling(query):
    runs = rows(
        "payload user_runtime page_faults_delta",
        ({"calcs": "1000"}, 10, None),
        ({"calcs": "01000"}, 14, 6),
        ({"calcs": "3000"}, 18, None),
        ({"calcs": "-1"}, 99, 1),
        ({"calcs": "5", "arraySize": "1000000"}, 7, None),
        **FUNCTION_CONFIG,
    )
    assert query("payload_scaling", runs=runs) == [
        ("f", 128, False, 3, 2, 14, 6, 3),
        ("f", 128, True, 1, 1, 7, None, None),
    ]


def test_user_runtime_histogram(query):
    runs = rows(
        "function_name user_runtime", ("f", 0), ("f", 2), ("f", 3), ("f", 30), ("g", 7)
    )
    result = query("user_runtime_histogram", runs=runs)
    assert len(result) == 20
    assert [row for row in result if row[-1]] == [
        ("f", 0, 0, 3, 2),
        ("f", 1, 3, 6, 1),
        ("f", 9, 27, 30, 1),
        ("g", 5, 7, 7.1, 1),
    ]


def test_language_comparison(query):
    runs = rows(
        "lang newcontainer runtime",
        ("b", 0, 4),
        ("B", 0, 4),
        ("a", 0, 10),
        ("a", 1, 1),
        **FUNCTION_CONFIG,
    )
    assert [row[2:] for row in query("language_comparison", runs=runs)] == [
        (0, "B", 1, 4, 1, 1),
        (0, "a", 1, 10, 3, 2.5),
        (0, "b", 1, 4, 2, 1),
    ]


def test_fastest_language_mix(query):
    runs = rows(
        "function_memory stage lang runtime",
        (128, 0, "go", 1),
        (128, 0, "java", 5),
        (128, 1, "java", 2),
        (128, 1, "lua", 2),
        (256, 0, "go", 3),
        (256, 1, "lua", 4),
        newcontainer=0,
    )
    assert query(
        "fastest_language_mix", runs=runs, experiments=[{"function_names": ["f", "g"]}]
    ) == [
        ("f>g", 128, 2, ["go", "java"], 3, "java", 7),
        ("f>g", 256, 2, ["go", "lua"], 7, None, None),
    ]


def test_detect_runtime_regressions(query):
    samples = {2: [9, 11], 1: [19, 21], 3: [500], 4: [20, 20], 5: [7, 7], 9: [1, 2]}
    runs = [
        {
            "experiment_id": experiment_id,
            "runtime": runtime,
            "newcontainer": 0,
            "function_name": "f",
        }
        for experiment_id, runtimes in samples.items()
        for runtime in runtimes
    ]
    experiments = rows("started_at", (at(1),), (at(0),), (at(2),), (at(3),), (at(3),))
    result = query("detect_runtime_regressions", runs=runs, experiments=experiments)
    assert [(row[0], *row[6:]) for row in result] == [
        (1, 2, 2, 2, 20, 10, T, P, "slower"),
        (4, 1, 2, 2, 20, 20, 0, 1, "undecided"),
        (5, 4, 2, 2, 7, 20, None, None, "undecided"),
    ]


def test_function_baseline_test(query):
    runs = rows(
        "function_name runtime",
        ("g", 9),
        ("g", 11),
        ("f", 19),
        ("f", 21),
        ("h", 1),
        function_memory=128,
    )
    assert query("function_baseline_test", runs=runs) == [
        (128, "g", "f", 2, 2, 10, 20, -T, P, "faster")
    ]
