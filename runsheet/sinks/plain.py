"""Shuffle-free writers, their readers, and the file format options shared by all sinks."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runsheet.sinks.folders import Folder

_SCHEMA_FILE = "_schema.json"
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default, the CSV reader parses both a quoted empty string ("") and an empty field as null.
KEEP_EMPTY_CSV_OPTIONS = {"nullValue": "\0"}
# These options ensure that data round-trips unchanged.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        "header": "true",
        "multiLine": "true",
        **VERBATIM_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
    },
    "text": {"lineSep": "\n"},
}


def create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer for a staging folder, which is committed by rename instead of a `_SUCCESS` file."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        **_FORMAT_OPTIONS[file_format],
    }
    # Append mode allows writing to the existing staging folder without deleting its contents.
    return rows.write.format(file_format).options(**options).mode("append")


def create_reader(folder: Folder, file_format: str) -> DataFrameReader:
    """Create a reader whose format options match those of `create_writer`."""
    return folder.spark.read.format(file_format).options(
        **_FORMAT_OPTIONS[file_format], **KEEP_EMPTY_CSV_OPTIONS
    )


def save_schema(rows: DataFrame, folder: Folder) -> None:
    """Save the schema in a sidecar file, so it is available even when the output is empty."""
    folder.write_note(_SCHEMA_FILE, rows.schema.json())


def load_schema(folder: Folder) -> StructType:
    """Load the schema written by `save_schema`."""
    return StructType.fromJson(json.loads(folder.read_note(_SCHEMA_FILE)))


def write_plain(rows: DataFrame, folder: Folder, file_format: str = "parquet") -> None:
    """Write rows and their schema without repartitioning."""
    save_schema(rows, folder)
    create_writer(rows, file_format).save(folder.path)


def write_sorted(rows: DataFrame, folder: Folder, keys: Sequence[str]) -> None:
    """Write Parquet sorted within partitions, so that filters on `keys` can skip most pages."""
    write_plain(rows.sortWithinPartitions(*keys), folder)


def read_plain(folder: Folder, file_format: str = "parquet") -> DataFrame:
    """Read the output of `write_plain` or `write_sorted`."""
    return (
        create_reader(folder, file_format).schema(load_schema(folder)).load(folder.path)
    )


def write_routed(rows: DataFrame, folder: Folder, area: Column) -> None:
    """Write Parquet partitioned by `area`, such as valid and quarantined rows, in a single pass."""
    routed_df = rows.withColumn("area", area)
    save_schema(routed_df, folder)
    create_writer(routed_df, "parquet").partitionBy("area").save(folder.path)


def read_routed(folder: Folder, area: str) -> DataFrame:
    """Read one `area` partition written by `write_routed`. A missing partition gives no rows."""
    return read_plain(folder).filter(F.col("area") == area).drop("area")
