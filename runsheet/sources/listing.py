"""Distributed file listing and whole-file reads, including hidden and empty files.

Directories are traversed breadth-first, with each level listed in parallel by Spark tasks.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.session import materialise, get_shuffle_partitions
from runsheet.sinks.folders import Folder
from runsheet.task_files import TaskFileSystems, flat_map_rows

_ENTRY_SCHEMA = "root string, path string, modified_at timestamp"


def find_files(
    spark: SparkSession, pattern: str, *, recursive: bool = True
) -> DataFrame:
    """Run `list_files` on the folders or files that match a path or glob pattern."""
    roots = [(folder.path,) for folder in Folder(spark, pattern).matches()]
    if not roots:
        raise FileNotFoundError(f"Nothing is at {pattern}")
    return list_files(spark.createDataFrame(roots, "root string"), recursive=recursive)


def list_files(roots: DataFrame, *, recursive: bool = True) -> DataFrame:
    """List the `path` and `modified_at` of files under each distinct `root` (scheme required)."""
    levels = []
    folders = roots.select("root", F.col("root").alias("path")).distinct()
    while not levels or (recursive and not folders.isEmpty()):
        repartitioned = folders.repartition(
            get_shuffle_partitions(roots.sparkSession), "path"
        )
        levels.append(
            materialise(
                flat_map_rows(
                    repartitioned, _list_entries, f"{_ENTRY_SCHEMA}, is_file boolean"
                )
            )
        )
        folders = levels[-1].filter(~F.col("is_file")).select("root", "path")
    return reduce(DataFrame.union, levels).filter("is_file").drop("is_file")


def with_file_contents(files: DataFrame) -> DataFrame:
    """Add the text of the file at each `path` as `body`, replacing invalid UTF-8 bytes."""
    path_index = files.columns.index("path")

    def read_file(store: TaskFileSystems, *row: object) -> Iterator[tuple]:
        with store.open(row[path_index]) as stream:
            yield *row, stream.read()

    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    binary_files = flat_map_rows(
        repartitioned, read_file, f"{files.schema.toDDL()}, body binary"
    )
    return binary_files.withColumn("body", decode_utf8("body"))


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def relative_path() -> Column:
    """Return `path` relative to `root`, or the file name if the root is the file itself."""
    subpath = F.substr("path", F.length("root") + 2)
    return F.when(subpath != "", subpath).otherwise(F.substring_index("path", "/", -1))


def _list_entries(store: TaskFileSystems, root: str, folder: str) -> Iterator[tuple]:
    for path, entry in store.entries(folder):
        yield root, path, entry.mtime, entry.is_file
