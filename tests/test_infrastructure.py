"""Tests for the call log report job across consecutive sessions."""

from decimal import Decimal

from runsheet.analysis.cost import Pricing
from runsheet.infrastructure.call_log import write_infrastructure_report
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain
from runsheet.sources.tables import read_table
from tests.support import collect_dict, records, table, collect_tuples


def make_call_log(spark, *lines):
    return table(spark, "call_log", *({"line": line} for line in lines))


def test_report_compares_session_with_previously_saved_keys(spark, output):
    first_log_df = make_call_log(
        spark, '"a",30,20,10,900,1,"X 1","h"', '"b",50,20,30,900,1,"X 1","h"', '"c",5'
    )
    write_infrastructure_report(
        first_log_df, table(spark, "saved_keys"), output, report_time=1000
    )
    version_dir = Folder(spark, output).current()

    def read_section(name):
        return read_plain(version_dir / name, "csv")

    assert collect_dict(read_section("containers"), "uuid", "avg_elapsed") == {
        "a": 30,
        "b": 50,
    }
    assert collect_tuples(read_section("hosts"), "host", "uptime", "containers") == [
        ("h", 100, 2)
    ]
    assert collect_dict(read_section("cpus"), "cpu", "uses") == {"X_1": 2}
    assert collect_dict(read_section("tenancy"), "label", "avg_latency") == {
        "X 1-2": 20
    }
    assert collect_dict(read_section("rejected_lines"), "line_id", "line") == {
        3: '"c",5'
    }

    second_log_df = make_call_log(
        spark, '"a",900,500,400,900,0,"X 1","g"', '"d",900,500,400,900,1,"X 1","g"'
    )
    summary_df = write_infrastructure_report(
        second_log_df,
        read_table(spark, version_dir.path, "saved_keys"),
        output,
        report_time=1000,
        pricing=Pricing(Decimal("0.5"), 2000),
    )
    assert collect_tuples(
        summary_df, "recycled_containers", "recycled_hosts", "total_cost"
    ) == [(1, 0, 1)]
    version_dir = Folder(spark, output).current()
    assert records(read_section("summary")) == records(summary_df)
