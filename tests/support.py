"""Helpers for building small test tables and comparing results."""

import math
import time
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsheet.orders.parsing import LINE_SCHEMA
from runsheet.sinks.folders import Folder
from runsheet.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    return spark.createDataFrame(_to_arrow(schema, rows), StructType.fromDDL(schema))


def _to_arrow(schema: str, rows: list) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        struct.names
    )
    assert not unknown_columns, f"No such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _required_columns(name: str, row_number: int) -> dict:
    iteration_key = {"experiment_id": 1, "memory_setting": 0, "iteration": 0}
    call_key = {**iteration_key, "thread_id": 0, "run_no": row_number}
    return {
        "experiments": {
            "experiment_id": row_number,
            "name": "trial",
            "function_names": ["f"],
            "platform": "HTTP",
            "started_at": START_TIME,
        },
        "payloads": {"payload_id": row_number, "experiment_id": 1, "origin": "list"},
        "runs": {
            "run_id": row_number,
            **call_key,
            "received_at": at(row_number),
            "version": "0.5",
        },
        "responses": {
            "call_id": row_number,
            **call_key,
            "client": "http",
            "sent_at": at(row_number),
            "round_trip_time": Decimal(100),
            "payload": "{}",
        },
        "run_files": {
            "file_id": row_number,
            "experiment_id": 1,
            "source": "runner",
            "folder": "history/trial",
            "file_name": f"run{row_number}.json",
            "modified_at": at(row_number),
        },
        "reports": {
            "report_id": row_number,
            "experiment_id": 1,
            "file_name": f"report{row_number}.csv",
        },
        "call_log": {"line_id": row_number, "experiment_id": 1},
        "saved_keys": {"experiment_id": 1},
        "probes": {
            "probe_id": row_number,
            "experiment_id": 1,
            "lang": "python",
            "start_time": 0,
        },
        "proc_snapshots": {
            "probe_id": 1,
            "poll_no": row_number,
            "taken_time": 1000 * row_number,
        },
        "order_csv_lines": {
            "file_name": "orders.csv",
            "line_no": row_number,
            "uploaded_at": START_TIME,
        },
    }[name]


def arrow_table(name: str, *rows: dict) -> pa.Table:
    """Build an input table. Rows default to ids from 1, arrival in id order, and experiment 1."""
    rows_with_defaults = [
        _required_columns(name, row_number) | row
        for row_number, row in enumerate(rows, 1)
    ]
    return _to_arrow(SCHEMAS[name], rows_with_defaults)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build an input table with `arrow_table` and return it as a DataFrame."""
    return spark.createDataFrame(
        arrow_table(name, *rows), StructType.fromDDL(SCHEMAS[name])
    )


def make_order_line(**overrides: str) -> str:
    """Build a synthetic order CSV line with the given field overrides."""
    defaults = (
        "North,Arland,Tea,Online,M,1/2/2020,1,1/4/2020,3,2.50,1.5,7.50,4.50,3.00".split(
            ","
        )
    )
    return ",".join(
        overrides.get(name, default)
        for (name, _, _), default in zip(LINE_SCHEMA, defaults)
    )


def write_files(folder: Path, contents: dict[str, str]) -> None:
    """Write files under `folder` from a mapping of relative paths to text."""
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def snapshot_files(folder: Folder) -> dict[str, bytes]:
    """Read a folder's part files recursively into a dict keyed and sorted by relative path."""
    files = sorted(Path(folder.path).rglob("part-*"))
    return {str(file.relative_to(folder.path)): file.read_bytes() for file in files}


def read_folder_lines(folder: Folder) -> list[str]:
    """Read a folder's part files recursively and return their raw text lines in path order."""
    return b"".join(snapshot_files(folder).values()).decode().split("\n")[:-1]


def records(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by all columns, with maps as dicts and timestamps in UTC."""
    return sorted(_to_records(rows.toArrow()), key=_sort_key)


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, converted and sorted like `records`."""
    return [
        tuple(row.values())
        for row in records(rows.select(*columns) if columns else rows)
    ]


def collect_dict(rows: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict. Keys must be unique."""
    pairs = collect_tuples(rows, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def query_duckdb(statement: str, tables_dir: Path | str) -> list[dict]:
    """Run SQL in DuckDB over a directory of Parquet tables and return rows like `records`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return sorted(
            _to_records(connection.sql(statement).to_arrow_table()), key=_sort_key
        )


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and values are equal, tolerating rounding errors only in doubles."""
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def setting(spark: SparkSession, name: str, value: object):
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list that is populated on exit with the physical plan of each action in the block.

    Intermediate checkpoints and writes are included.
    """
    sc = spark.sparkContext
    job_description = uuid.uuid4().hex
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()
    sc.setJobDescription(job_description)
    start_ms = time.time_ns() // 1_000_000
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    newest_first = status_store.executionsList().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).submissionTime() >= start_ms - 1000
    ):
        if execution.description() == job_description:
            plans.append(execution.physicalPlanDescription())


def _to_records(rows: pa.Table) -> list[dict]:
    return rows.to_pylist(maps_as_pydicts="strict")


def _sort_key(row: dict) -> list:
    def to_comparable(value: object) -> object:
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, dict | list) else value

    return [(value is not None, to_comparable(value)) for value in row.values()]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
