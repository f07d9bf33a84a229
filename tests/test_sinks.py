"""Tests that sinks write atomically, round-trip data and preserve existing output."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import (
    read_by_key,
    named_folder,
    read_named,
    write_keyed,
    write_lines,
    write_named,
)
from runsheet.sinks.plain import read_routed, write_routed
from runsheet.sinks.stores import Store, split_by_arrival_time, keep_all
from tests.support import at, create_df, read_folder_lines, records, collect_tuples

EDGE_CASE_KEYS = [
    "plain",
    "Plain",
    " a,b ",
    'say "hi"',
    "two\nlines",
    "100%0A",
    "../up",
    "é😀",
    "",
    None,
]


def test_only_committed_editions_are_visible(spark, output):
    folder = Folder(spark, output)
    with pytest.raises(FileNotFoundError):
        folder.current()
    for text in ("first", "second"):
        with folder.next_edition() as staging_folder:
            staging_folder.write_note("note", text)
        with pytest.raises(InterruptedError), folder.next_edition() as staging_folder:
            staging_folder.write_note("note", "unfinished")
            raise InterruptedError
        assert folder.current().read_note("note") == text
    assert folder.edition(1).read_note("note") == "first"


def test_concurrent_write_conflict_rejects_later_commit(spark, output):
    folder = Folder(spark, output)
    with pytest.raises(
        FileExistsError
    ), folder.next_edition(), folder.next_edition() as staging_folder:
        staging_folder.write_note("note", "faster")
    assert folder.current().read_note("note") == "faster"


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_keyed_rows_round_trip(spark, output, file_format):
    rows = [(key, at(0.000001), Decimal("-1.50")) for key in EDGE_CASE_KEYS]
    df = create_df(spark, "key string, time timestamp, x decimal(9,2)", rows)
    folder = Folder(spark, output)
    write_keyed(df, folder, ["key"], file_format=file_format)
    assert records(read_by_key(folder)) == records(df)
    for row in rows[::3]:
        assert collect_tuples(read_by_key(folder, key=row[0])) == [row]


def test_keyed_lines_round_trip(spark, output):
    rows = [
        (key, n, line)
        for key in EDGE_CASE_KEYS
        for n, line in enumerate(['a,"b', "", " c\r"])
    ]
    df = create_df(spark, "key string, line_no int, line string", rows)
    folder = Folder(spark, output)
    write_lines(df, folder, ["key"])
    assert records(read_by_key(folder)) == records(df)


@pytest.mark.usefixtures("any_group_size")
def test_write_named_creates_one_sorted_partition_per_name(spark, output):
    names = ["a/b.csv", "a_b.csv", "../up"]
    descending_rows = [(name, n) for n in range(60, 0, -1) for name in names]
    df = create_df(spark, "name string, n int", descending_rows)
    folder = Folder(spark, output)
    write_named(df, folder, "name", ["n"], ["n"])
    assert len(list(Path(output).glob("name=*"))) == 3
    for name in names:
        data_lines = [
            line
            for line in read_folder_lines(named_folder(folder, "name", name))
            if line != "n"
        ]
        assert data_lines == [str(n) for n in range(1, 61)]
    assert read_named(folder, "name", names[0]).count() == 60


def test_read_routed_returns_no_rows_for_unused_route(spark, output):
    folder = Folder(spark, output)
    write_routed(spark.range(2), folder, F.lit("good"))
    assert [read_routed(folder, route).count() for route in ("good", "bad")] == [2, 0]


def create_count_store(spark, path):
    return Store(
        spark, path, sums=lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )


def test_store_merges_each_batch_and_compacts_automatically(spark, output):
    store = create_count_store(spark, output)
    for batch in range(17):
        store.commit(sums=create_df(spark, "key int, n bigint", [(None, 2**batch)]))
        assert collect_tuples(store.table("sums")) == [(None, 2 ** (batch + 1) - 1)]
    assert len({Path(file).parent for file in store.table("sums").inputFiles()}) == 2
    assert collect_tuples(store.table("sums", version=3)) == [(None, 7)]


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = create_count_store(spark, output)
    df = create_df(spark, "key int, n bigint", [(1, 1)])
    store.commit(sums=df, log=spark.range(1))
    failing_df = spark.range(1).filter(F.assert_true(F.col("id") < 0).isNull())
    with pytest.raises(PySparkException):
        store.commit(sums=df, log=failing_df)
    assert collect_tuples(store.table("sums")) == [(1, 1)]
    store.commit(sums=df, log=spark.range(1))
    assert (collect_tuples(store.table("sums")), store.table("log").count()) == (
        [(1, 2)],
        2,
    )


def test_unseen_excludes_already_stored_keys(spark, output):
    store = Store(spark, output)
    store.commit(log=spark.range(2, 4))
    assert collect_tuples(store.unseen(spark.range(5), ["id"], "log")) == [
        (0,),
        (1,),
        (4,),
    ]


@pytest.mark.parametrize("seconds", [[], [5, 5], [0, 0.000001, 1, 2, 3]])
def test_each_row_is_in_exactly_one_arrival_batch(spark, seconds):
    df = create_df(spark, "time timestamp", [(at(second),) for second in seconds])
    batches = split_by_arrival_time(df, "time", 3)
    assert [
        row for batch_df in batches for row in collect_tuples(batch_df)
    ] == collect_tuples(df)


def test_append_only_table_is_compacted(spark, output):
    store = Store(spark, output, rows=keep_all)
    for batch in range(5):
        assert store.version == batch
        store.commit(rows=spark.range(2))
    assert collect_tuples(store.table("rows")) == [(0,)] * 5 + [(1,)] * 5
    assert {path.split("/")[-3] for path in store.table("rows").inputFiles()} == {
        "00000004",
        "00000005",
    }
