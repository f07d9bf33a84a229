"""Test the report, workflow and planning queries against hand-calculated results."""

from tests.support import at
from tests.worked import rows

SHOW_AS_LIST_INPUTS = {
    "experiments": [
        {
            "output_groups": ["g", "g", "uuid"],
            "show_as_list": ["v", "uuid", "x"],
            "ignore_from_all": ["x"],
        }
    ],
    "run_files": rows(
        "body",
        ('{"g": 1, "v": "b", "uuid": "u", "containerID": "c", "x": 1}',),
        ('{"g": "1", "v": 10}',),
        ('{"g": 1, "v": "b"}',),
        ('{"g": 2, "v": [3]}',),
        ('{"v": "no group"}',),
    ),
}


def test_attribute_catalog(query):
    files = rows(
        "body",
        ('{"lang": "go", "a": 1e0002, "A": " 1"}',),
        ('{"lang": "go", "a": null, "A": [1]}',),
        ('{"lang": "go", "a": "-0.5"}',),
        ('{"a": true}',),
        ("{}",),
        ("[]",),
    )
    assert query("attribute_catalog", run_files=files) == [
        (None, "a", 1, 1, 0, 0, 0, False),
        ("go", "A", 2, 1, 0, 1, 0, False),
        ("go", "a", 3, 0, 1, 0, 2, True),
        ("go", "lang", 3, 0, 0, 0, 0, False),
    ]


def test_category_value_lists(query):
    assert query("category_value_lists", **SHOW_AS_LIST_INPUTS) == [
        (1, "history/trial", "g", "1", "v", ["10", "b"], 2)
    ]


def test_listed_category_values(query):
    assert query("listed_category_values", **SHOW_AS_LIST_INPUTS) == [
        (1, "history/trial", "g", "1", "v", "10", 1),
        (1, "history/trial", "g", "1", "v", "b", 2),
    ]


def test_report_section_cells(query):
    body = "Raw:\nold,x\n\nRaw:\r\na,b\n1,-999999999999\nremark\n3,4,5"
    assert query("report_section_cells", reports=[{"body": body}, {"body": None}]) == [
        (1, "Raw", 1, 1, "a", "1", True),
        (1, "Raw", 1, 2, "b", None, True),
        (1, "Raw", 2, 1, "a", "3", False),
        (1, "Raw", 2, 2, "b", "4", False),
        (1, "Raw", 2, 3, None, "5", False),
    ]


def test_runtime_overlap(query):
    runs = rows(
        "experiment_id vm_id start_time end_time",
        (1, None, 0, 8),
        (1, None, 7, 10),
        (1, None, 10, 9),
        (1, "h", 0, 10),
        (2, "h", 0, 10),
        (2, "h", 0, 10),
    )
    experiments = [{"overlap_filter": "vmID"}, {"overlap_filter": "other"}]
    assert query("runtime_overlap", runs=runs, experiments=experiments) == [
        (1, 1, 0.12),
        *((run_id, 0, 0) for run_id in range(2, 7)),
    ]


def test_custom_attribute_report(query):
    extras = [
        {"n": "0.0000025", "t": "x"},
        {"n": "0.499998", "none": None},
        {"n": " 1"},
        None,
    ]
    assert query(
        "custom_attribute_report", runs=[{"extras": attrs} for attrs in extras]
    ) == [
        (None, "n", 3, 3, 2, 0.5, 0.000002, 0.499998, 0.12),
        (None, "t", 1, 1, 0, None, None, None, None),
    ]


def test_error_attribute_report(query):
    runs = [
        {"version": None, "extras": {"errorMessage": "late", "CPUError": None}},
        {"extras": {"errorMessage": "late", "error": "no"}},
        {},
        {},
    ]
    assert query("error_attribute_report", runs=runs) == [
        (1, "CPUError", None, 1, 0.25, at(1), at(1)),
        (1, "errorMessage", "late", 2, 0.5, at(1), at(2)),
    ]


def test_workflow_end_to_end(query):
    runs = rows(
        "run_no stage start_time end_time runtime newcontainer",
        (0, 10, 50, 57, 7, 1),
        (0, 2, 0, 7, 7, 1),
        (0, 2, 0, 99, 99, 1),
        (0, 2, 20, None, None, 0),
        (1, 0, None, None, None, None),
    )
    assert query("workflow_end_to_end", runs=runs) == [
        (1, 0, 0, 0, 0, 3, 2, "2>2>10", 14, None, 57, 2),
        (1, 0, 0, 0, 1, 1, 0, "0", None, None, None, None),
    ]


def test_stage_handoff_inputs(query):
    experiment = {
        "pass_payloads": True,
        "transitions": {"a": "in", "b": "in", "c": None, "z": "in"},
    }
    runs = rows(
        "stage payload extras",
        (2, {"c": None, "in": "own"}, None),
        (0, None, {"a": "1", "b": "2", "c": "3"}),
        run_no=0,
    )
    assert query("stage_handoff_inputs", runs=runs, experiments=[experiment]) == [
        (1, "a", "1", "previous"),
        (1, "b", "2", "previous"),
        (1, "c", None, "payload"),
        (1, "in", "2", "renamed"),
    ]


def test_find_missing_calls(query):
    experiments = [
        {"total_runs": 5, "threads": 2},
        {
            "total_runs": 1,
            "threads": 1,
            "function_names": ["f", "g"],
            "memory_settings": [64, None, 64],
        },
        {"threads": 0},
    ]
    runs = rows(
        "experiment_id memory_setting thread_id run_no stage version extras",
        (1, 0, 0, 0, None, None, {"errorMessage": "retried"}),
        (1, 0, 0, 0, None, "1", None),
        (1, 0, 0, 1, None, None, {"errorMessage": "first"}),
        (1, 0, 0, 1, None, None, None),
        (1, 0, 1, 0, None, None, {"errorMessage": "late"}),
        (1, 0, 1, 1, 0, "1", None),
        (2, 64, 0, 0, 0, "1", None),
    )
    assert query("find_missing_calls", runs=runs, experiments=experiments) == [
        (1, 0, 0, 0, 1, None, "failed", 2, None),
        (1, 0, 0, 1, 0, None, "failed", 1, "late"),
        (1, 0, 0, 1, 1, None, "no_record", 0, None),
        (2, 64, 0, 0, 0, 1, "no_record", 0, None),
    ]
