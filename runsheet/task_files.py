"""List, read and write individual files from within Spark tasks.

Spark's file listing skips names that begin with '_' or '.', its readers return no row for an empty
file, and its writers generate their own file names. Where that would lose or misplace data, tasks
use PyArrow file systems instead, with credentials from the executor environment.
"""

import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
BATCH_ROWS = 5000
BATCH_BYTES = 8 * 2**20


class TaskFileSystems:
    """Per-task cache of open file systems. Paths are Hadoop-style and include a scheme."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def entries(self, path: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the path and metadata of a directory's direct children, or of a single file."""
        filesystem, fs_path = self._locate(path)
        if (file_info := filesystem.get_file_info(fs_path)).is_file:
            yield path, file_info
            return
        for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
            is_checksum = entry.base_name.startswith(".") and entry.base_name.endswith(
                ".crc"
            )
            if (
                entry.type in (fs.FileType.File, fs.FileType.Directory)
                and not is_checksum
            ):
                yield f"{path}/{entry.base_name}", entry

    def open(self, path: str) -> pa.NativeFile:
        """Open a file as a raw byte stream."""
        filesystem, fs_path = self._locate(path)
        return filesystem.open_input_stream(fs_path, compression=None)

    def write(self, path: str, content: bytes) -> None:
        """Write a file, creating parent directories as needed."""
        filesystem, fs_path = self._locate(path)
        filesystem.create_dir(posixpath.dirname(fs_path))
        with filesystem.open_output_stream(fs_path, compression=None) as stream:
            stream.write(content)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = path.partition(":")
        host, _, relative_path = rest.removeprefix("//").partition("/")
        root_uri = f"{SCHEME_ALIASES.get(scheme, scheme)}://{quote(host, safe='@:')}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._roots[root_uri]
        return filesystem, posixpath.join(base_path, relative_path)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map each row to rows of `schema` with `func(filesystems, *row)`, in bounded batches.

    `func` is pickled by value, so the library does not need to be installed on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystems = TaskFileSystems()
        results = []
        buffered_bytes = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(filesystems, *row.values()):
                results.append(result)
                buffered_bytes += sum(
                    len(value) for value in result if isinstance(value, bytes)
                )
                if len(results) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                    results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_partition, spark_schema)
