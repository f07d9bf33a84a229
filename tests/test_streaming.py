"""Test that streaming results match batch results regardless of batching, order or failures."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runsheet import catalog
from runsheet.sinks.stores import FAN_IN, Store
from runsheet.streaming import containers, landing, orders, queries
from tests.support import (
    assert_same_records,
    collect_dict,
    make_order_line,
    records,
    query_duckdb,
    table,
    collect_tuples,
    write_files,
)

STREAMING_QUERIES = catalog.public_functions(queries)
# Enough micro-batches to trigger store compaction.
NUM_BATCHES = FAN_IN + 1
STREAMED_TABLES = {
    "stream_land_run_files": "run_files",
    "stream_order_files": "order_csv_lines",
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_with_out_of_order_input_and_crash(
    spark, disturbed_tables, tmp_path, output, monkeypatch, name
):
    source_name = f"{STREAMED_TABLES.get(name, 'runs')}.parquet"
    source_table = pq.read_table(f"{disturbed_tables}/{source_name}")
    shuffled_indices = random.Random(name).sample(
        range(len(source_table)), len(source_table)
    )
    (tmp_path / source_name).mkdir()
    (tmp_path / "experiments.parquet").symlink_to(
        f"{disturbed_tables}/experiments.parquet"
    )

    def run_batch(batch_id):
        pq.write_table(
            source_table.take(shuffled_indices[batch_id::NUM_BATCHES]),
            tmp_path / source_name / f"{batch_id}.parquet",
        )
        return STREAMING_QUERIES[name](spark, str(tmp_path), output)

    def commit_and_crash(store, **tables):
        original_commit(store, **tables)
        raise InterruptedError

    original_commit = Store.commit
    assert not run_batch(0).isEmpty()
    if name == "stream_land_run_files":
        run_batch(1)
    else:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "commit", commit_and_crash)
            run_batch(1)
    *_, final_df = map(run_batch, range(2, NUM_BATCHES))
    expected = query_duckdb(catalog.sql_statements()[name], disturbed_tables)
    assert_same_records(records(final_df), expected)


def test_late_arriving_run_merges_two_sessions(spark, output):
    view = containers.container_sessions()

    def apply_and_collect_sessions(batch_id, *start_times):
        runs_df = table(
            spark,
            "runs",
            *({"uuid": "a", "start_time": start} for start in start_times),
        )
        view.apply(runs_df, batch_id, output)
        return collect_tuples(
            view.read(spark, output), "first_start", "last_start", "runs"
        )

    assert apply_and_collect_sessions(0, -1, 299_999) == [
        (-1, -1, 1),
        (299_999, 299_999, 1),
    ]
    assert apply_and_collect_sessions(1, 5) == [(-1, 299_999, 3)]


def test_rejects_store_not_written_by_the_stream(spark, output):
    with pytest.raises(ValueError, match="not written by the stream"):
        containers.container_registry().apply(table(spark, "runs", {}), 7, output)


def test_duplicate_with_lower_line_number_replaces_existing_sale(spark, output):
    later_line = {"line_no": 9, "line": make_order_line(priority="L", revenue="5")}
    earlier_line = {
        "line_no": 2,
        "line": make_order_line(priority="H", revenue="7.005"),
    }
    orders.apply_order_batch(
        table(spark, "order_csv_lines", later_line, {"line": "x"}), 0, output
    )
    orders.apply_order_batch(table(spark, "order_csv_lines", earlier_line), 1, output)
    totals_df = orders.read_running_totals(spark, output)
    assert collect_tuples(totals_df, "priority", "orders", "revenue") == [
        ("High", 1, Decimal("7.01"))
    ]
    store = orders.sales_store(spark, output)
    assert collect_tuples(store.table("sales"), "line_no") == [(2,)]
    assert collect_tuples(store.table("quarantine"), "fault") == [("too_few_fields",)]


def test_ingests_files_exactly_once_and_preserves_source_files(spark, tmp_path, output):
    bucket = tmp_path / "drop"
    initial_files = {
        "a.json": '{"version": 1, "own": 2}',
        "_b.json": '{"version": 1}',
        "empty.json": "",
    }
    for files in (initial_files, {}, initial_files | {".c/.d.json": '{"version": 2}'}):
        write_files(bucket, files)
        landing.ingest_bucket(spark, str(bucket), output)
    assert collect_dict(
        landing.read_landed_runs(spark, output), "file_name", "attributes"
    ) == {
        "a.json": {"version": "1", "own": "2"},
        "_b.json": {"version": "1"},
        ".c/.d.json": {"version": "2"},
    }
    assert collect_dict(
        landing.read_quarantined_files(spark, output), "body", "status"
    ) == {"": "empty"}
    assert len(list(bucket.rglob("*.json"))) == 4
    assert list((tmp_path / "output/table/area=runs").glob("day=*"))
