"""Tests for the order jobs. The invalid lines are synthetic."""

import re

import pytest

from runsheet.orders import jobs, parsing
from runsheet.orders.parsing import classify_lines
from runsheet.session import HOT_GROUP_ROWS_CONF
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import named_folder
from runsheet.sinks.plain import read_plain
from tests.support import (
    at,
    collect_dict,
    executed_plans,
    read_folder_lines,
    make_order_line,
    records,
    setting,
    snapshot_files,
    table,
    collect_tuples,
    write_files,
)
from tests.worked import rows


def test_classify_lines_reports_first_validation_error(spark):
    expected_outcomes = {
        "Region,Country,Item Type": "header",
        "\ufeffRegion,Country,Item Type": "too_few_fields",
        "": "too_few_fields",
        make_order_line(order_date="2/29/2023", units="x"): "bad_date",
        make_order_line(ship_date="1/2/20"): "bad_date",
        make_order_line(units="1.0"): "bad_number",
        make_order_line(order_id="9" * 20, unit_price="1" * 50): "sale",
        make_order_line(profit="1e3", revenue="0"): "bad_number",
        make_order_line(profit="1 "): "bad_number",
        make_order_line(revenue="-0.00"): "zero_revenue",
        make_order_line(order_date="02/29/2024") + ",extra": "sale",
    }
    lines_df = table(
        spark, "order_csv_lines", *({"line": line} for line in expected_outcomes)
    )
    assert (
        collect_dict(classify_lines(lines_df), "line", "outcome") == expected_outcomes
    )


def test_transform_order_folder_processes_each_file_separately(spark, tmp_path, output):
    lines = [
        "Region,Country,Item Type",
        make_order_line(
            order_id="9",
            priority="C",
            order_date="01/05/2020",
            revenue="8",
            profit="-1",
        ),
        make_order_line(order_id="09", priority="L"),
        "torn",
        make_order_line(order_id="2", priority="?"),
    ]
    write_files(tmp_path / "in", {"may.v2.csv": "\n".join(lines), "other": lines[2]})
    for _ in range(2):
        sales_df = jobs.transform_order_folder(spark, f"{tmp_path}/in", output)
    assert collect_tuples(sales_df.groupBy("output_file").count()) == [
        ("may.v2-et.csv", 2),
        ("other-et", 1),
    ]

    edition = Folder(spark, output).current()
    header, *data_lines = read_folder_lines(
        named_folder(edition / "sales", "output_file", "may.v2-et.csv")
    )
    assert header.split(",")[13:] == [
        "Total Profit",
        "Order Processing Time",
        "Gross Margin",
    ]
    assert data_lines == [
        "North,Arland,Tea,Online,Critical,1/5/2020,9,1/4/2020,3,2.50,1.5,8,4.50,-1,-1,-0.13",
        "North,Arland,Tea,Online,,1/2/2020,2,1/4/2020,3,2.50,1.5,7.50,4.50,3.00,2,0.40",
    ]
    quarantine_df = read_plain(edition / "quarantine")
    assert collect_tuples(quarantine_df) == [
        ("may.v2.csv", 4, "too_few_fields", "torn")
    ]

    strict_sales_df = jobs.transform_order_folder(
        spark, f"{tmp_path}/in", output, strict=True
    )
    assert collect_tuples(strict_sales_df, "file_name") == [("other",)]


def test_transform_classifies_and_shuffles_lines_once(spark, output):
    lines_df = table(
        spark,
        "order_csv_lines",
        *({"line": make_order_line(order_id=n)} for n in "121"),
    )
    with executed_plans(spark) as plans:
        assert collect_tuples(
            jobs.transform_order_files(lines_df, output), "line_no"
        ) == [(1,), (2,)]
    assert sum("too_few_fields" in plan for plan in plans) == 1
    (shuffle_plan,) = (
        plan for plan in plans if re.search(r"Exchange \w+partitioning", plan)
    )
    assert set(re.findall(r"Exchange \w+\((\w+)", shuffle_plan)) == {"file_name"}
    assert "fields" not in shuffle_plan


def test_skewed_file_is_deduplicated_and_written_in_order_by_multiple_tasks(
    spark, output
):
    order_ids_by_file = {"hot": [n * n % 211 for n in range(300)], "small": [4, 1, 4]}
    lines = [
        {"file_name": file_name, "line": make_order_line(order_id=str(order_id))}
        for file_name, order_ids in order_ids_by_file.items()
        for order_id in order_ids
    ]
    with setting(spark, HOT_GROUP_ROWS_CONF, 40):
        jobs.transform_order_files(
            table(spark, "order_csv_lines", *lines).repartition(3), output
        )
    sales_folder = Folder(spark, output).current() / "sales"
    for file_name, order_ids in order_ids_by_file.items():
        parts = snapshot_files(
            named_folder(sales_folder, "output_file", f"{file_name}-et")
        ).values()
        written_ids = [
            int(line.split(b",")[6]) for part in parts for line in part.splitlines()[1:]
        ]
        assert written_ids == list(dict.fromkeys(order_ids))
        assert (len(parts) > 1) == (file_name == "hot")


@pytest.mark.parametrize("strict", [False, True])
def test_transform_handles_nulls_and_duplicate_lines(
    spark, output, any_group_size, strict
):
    unique_rows = rows(
        "file_name line_no line",
        (None, 1, make_order_line(order_id="1")),
        (None, 2, make_order_line(order_id="01")),
        (None, 3, ""),
        ("a", 1, make_order_line(order_id="1")),
        ("a", 2, make_order_line(order_id="2")),
        ("a", None, make_order_line(order_id="2")),
        ("b", 1, None),
    )
    lines_df = table(spark, "order_csv_lines", *unique_rows, *unique_rows)
    sales_df = jobs.transform_order_files(lines_df, output, strict=strict)
    sales_from_invalid_files = [] if strict else [(None, 1, 1)]
    expected = [*sales_from_invalid_files, ("a", 1, 1), ("a", 2, None)]
    assert collect_tuples(sales_df, "file_name", "order_id", "line_no") == expected
    quarantine_df = read_plain(Folder(spark, output).current() / "quarantine")
    assert (
        collect_tuples(quarantine_df, "file_name", "line_no")
        == [(None, 3)] * 2 + [("b", 1)] * 2
    )


def test_merge_is_idempotent_and_independent_of_batch_order(spark, output):
    lines_df = table(
        spark,
        "order_csv_lines",
        {
            "file_name": "b",
            "uploaded_at": at(1),
            "line": make_order_line(unit_cost="0.125"),
        },
        {
            "file_name": "a",
            "uploaded_at": at(2),
            "line": make_order_line(unit_cost="2"),
        },
        {
            "file_name": "a",
            "uploaded_at": at(2),
            "line": make_order_line(unit_cost="3"),
        },
        {"file_name": "a", "uploaded_at": at(2), "line": ""},
    )
    for file_name in "abab":
        jobs.merge_order_batch(lines_df.filter(lines_df.file_name == file_name), output)
    (order,) = records(jobs.read_stored_orders(spark, output))
    assert (order["file_name"], order["unit_cost"], order["files"]) == ("b", "0.125", 2)
    assert jobs.order_store(spark, output).table("quarantine").count() == 1


def test_merge_shuffles_raw_lines_before_casting(spark, output):
    lines_df = table(spark, "order_csv_lines", {"line": make_order_line()})

    def merge_and_get_min_by_columns():
        with executed_plans(spark) as plans:
            jobs.merge_order_batch(lines_df, output)
        (struct_fields,) = set(
            re.findall(r"partial_min_by\(struct\((.*?)\)", "".join(plans))
        )
        return set(re.findall(r"(\w+)#", struct_fields))

    assert [merge_and_get_min_by_columns() for _ in range(3)] == [
        set(lines_df.columns)
    ] * 3
    # The batch that triggers compaction is shuffled with earlier batches, not separately first.
    assert "line" not in merge_and_get_min_by_columns()


def test_stored_edge_case_lines_match_merge_of_parsed_sales(spark, output):
    unique_rows = rows(
        "file_name line_no uploaded_at line",
        ("a", 1, at(1), make_order_line(order_id="-0")),
        ("b", 1, None, make_order_line(order_id="000")),
        ("a", 2, at(1), make_order_line(order_id="-07")),
        (None, 2, at(1), make_order_line(order_id="-7")),
        ("a", 3, at(1), make_order_line(order_id="7")),
        ("a", None, at(1), make_order_line(order_id="007")),
        ("a", 4, at(1), make_order_line(order_id="9" * 20)),
        ("a", 5, at(1), make_order_line(order_id="x")),
        ("a", 6, at(1), ""),
        ("a", 7, at(1), None),
    )
    lines_df = table(spark, "order_csv_lines", *unique_rows, *unique_rows)
    store = jobs.order_store(spark, output)
    expected_df = store.merges["orders"](
        parsing.sales(classify_lines(lines_df, integers=["order_id"]))
    )
    for batch in range(1, 6):
        jobs.merge_order_batch(lines_df, output)
        batch_df = read_plain(store.folder.edition(batch) / "orders")
        assert (batch_df.dtypes, records(batch_df)) == (
            expected_df.dtypes,
            records(expected_df),
        )
    orders = collect_tuples(
        jobs.read_stored_orders(spark, output),
        "order_id",
        "file_name",
        "line_no",
        "files",
    )
    assert orders == [(-7, None, 2, 2), (0, "b", 1, 2), (7, "a", None, 1)]
    assert collect_tuples(store.table("quarantine"), "line_no") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_large_numbers_are_valid_unless_they_overflow_a_typed_column(spark, output):
    lines = [
        make_order_line(order_id="-0", unit_price="1" * 17),
        make_order_line(order_id="000"),
        make_order_line(order_id="9" * 20),
        make_order_line(order_id="0" + "9" * 20),
        make_order_line(order_id="5", revenue="1" * 17),
    ]
    lines_df = table(spark, "order_csv_lines", *({"line": line} for line in lines))
    assert collect_tuples(
        jobs.validate_order_files(lines_df), "sales", "repeated_orders", "accepted"
    ) == [(5, 2, True)]
    assert collect_tuples(
        jobs.transform_order_files(lines_df, output), "order_id", "unit_price"
    ) == [(0, "1" * 17)]
    quarantine_df = read_plain(Folder(spark, output).current() / "quarantine")
    assert collect_dict(quarantine_df, "line_no", "fault") == dict.fromkeys(
        [3, 4, 5], "too_large"
    )
