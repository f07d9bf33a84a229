"""Sharded output that supports key lookups without a full scan.

Partitioning by sheet or report would create billions of small files. Instead, rows are
hash-partitioned on their first key into `spark.runsheet.outputShards` shards, each sorted by all
keys. A lookup scans one shard, and a key with many rows is still written by many tasks.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runsheet.operators.slices import slice_skewed_groups
from runsheet.session import OUTPUT_SHARDS_CONF, get_shuffle_partitions, task_count
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import (
    KEEP_EMPTY_CSV_OPTIONS,
    VERBATIM_CSV_OPTIONS,
    save_schema,
    load_schema,
    create_reader,
    create_writer,
)

_LAYOUT_FILE = "_layout.json"
# Percent-encode line feeds so that a key containing one stays on a single line.
_LABEL_ESCAPES = [("%", "%25"), ("\n", "%0A")]


def write_keyed(
    rows: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    *,
    order: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write rows for `read_by_key`, sorting each key's rows by `order` within and across files.

    Rows are range-partitioned on `keys` and `order`, which together should be unique. Sampling
    the range boundaries takes an extra pass over `rows`.
    """
    sharded_df = _shard_and_sort(rows, folder, [*keys, *order], file_format)
    create_writer(sharded_df, file_format).partitionBy("shard").save(folder.path)


def write_lines(
    lines: DataFrame, folder: Folder, keys: Sequence[str], order: str = "line_no"
) -> None:
    """Write preformatted CSV lines for `read_by_key`, prefixed with their `keys` and `order` values.

    Use this for tables whose schema varies by key, where each key has its own header line.
    """
    prefix_cols = [*keys, order]
    sharded_df = _shard_and_sort(
        lines.select(*prefix_cols, "line"), folder, prefix_cols, "text"
    )
    prefix = F.to_csv(F.struct(*prefix_cols), VERBATIM_CSV_OPTIONS)
    for char, escaped in _LABEL_ESCAPES:
        prefix = F.replace(prefix, F.lit(char), F.lit(escaped))
    text = F.concat(prefix, F.lit(","), "line")
    create_writer(sharded_df.select(text, "shard"), "text").partitionBy("shard").save(
        folder.path
    )


def read_by_key(folder: Folder, /, **wanted: object) -> DataFrame:
    """Read the output of `write_keyed` or `write_lines`, filtered to the given column values."""
    layout = json.loads(folder.read_note(_LAYOUT_FILE))
    schema = load_schema(folder)
    shard_key = layout["key"]
    is_text = layout["format"] == "text"
    file_schema = (
        StructType().add("value", "string") if is_text else StructType(list(schema))
    )
    df = (
        create_reader(folder, layout["format"])
        .schema(file_schema.add("shard", "integer"))
        .load(folder.path)
    )
    if shard_key in wanted:
        value = F.lit(wanted[shard_key]).cast(schema[shard_key].dataType)
        df = df.filter(F.col("shard") == _shard_id(value, layout["shards"]))
    if is_text:
        df = _split_labels(df, schema)
    for name, value in wanted.items():
        df = df.filter(F.col(name).eqNullSafe(value))
    return df.select(*schema.names)


def write_named(
    rows: DataFrame,
    folder: Folder,
    name: str,
    order: Sequence[str],
    columns: Sequence[Column | str],
    file_format: str = "csv",
    *,
    already_dealt: bool = False,
) -> None:
    """Write `columns`, partitioned by the column `name` and sorted by `order`.

    Use this when `name` identifies input files, folders or buckets, so there are no more output
    folders than input files. Each value's rows go to a single file, except for skewed groups,
    which span several files that preserve the sort order when read in file name order.

    Set `already_dealt` to skip the shuffle for pre-partitioned rows. Each value must then be in
    one partition, or in consecutive partitions that follow `order`.
    """
    partitioned_df = rows if already_dealt else _repartition_by_name(rows, name, order)
    sorted_df = partitioned_df.withColumn(
        name, sanitise_file_name(F.col(name))
    ).sortWithinPartitions(name, *order)
    create_writer(sorted_df.select(*columns, name), file_format).partitionBy(name).save(
        folder.path
    )


def named_folder(folder: Folder, name: str, value: str) -> Folder:
    """Return the partition folder that `write_named` uses for `value`."""
    return (
        folder
        / f"{name}={folder.spark.range(1).select(sanitise_file_name(F.lit(value))).first()[0]}"
    )


def read_named(
    folder: Folder, name: str, value: str, file_format: str = "csv"
) -> DataFrame:
    """Read the partition that `write_named` wrote for `value`, with all columns as strings."""
    return create_reader(folder, file_format).load(
        named_folder(folder, name, value).path
    )


def sanitise_file_name(name: Column) -> Column:
    """Return a short, portable file or folder name, with a hash suffix to avoid collisions."""
    sanitised = F.right(F.regexp_replace(name, "[^A-Za-z0-9._-]", "_"), F.lit(100))
    return F.concat(sanitised, F.lit("-"), F.hex(F.xxhash64(name)))


def _repartition_by_name(rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    slicing = slice_skewed_groups(rows, [name], order)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if slicing:
        return slicing.sliced(rows).repartitionByRange(num_partitions, name, "_slice")
    return rows.repartition(num_partitions, name)


def _shard_id(key: Column, num_shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def _shard_and_sort(
    rows: DataFrame, folder: Folder, sort_cols: Sequence[str], file_format: str
) -> DataFrame:
    spark = rows.sparkSession
    num_shards = int(spark.conf.get(OUTPUT_SHARDS_CONF, str(task_count(spark))))
    layout = {"format": file_format, "key": sort_cols[0], "shards": num_shards}
    folder.write_note(_LAYOUT_FILE, json.dumps(layout))
    save_schema(rows, folder)
    return rows.withColumn("shard", _shard_id(F.col(sort_cols[0]), num_shards)).orderBy(
        "shard", *sort_cols
    )


def _split_labels(text_df: DataFrame, schema: StructType) -> DataFrame:
    prefix_schema = StructType(schema.fields[:-1])
    pattern = rf'(?s)\A((?:(?:"[^"]*+"|[^,"]++)*+,){{{len(prefix_schema)}}})(.*)'
    prefix = F.regexp_extract("value", pattern, 1)
    for char, escaped in reversed(_LABEL_ESCAPES):
        prefix = F.replace(prefix, F.lit(escaped), F.lit(char))
    return text_df.select(
        F.from_csv(
            prefix,
            prefix_schema.simpleString(),
            VERBATIM_CSV_OPTIONS | KEEP_EMPTY_CSV_OPTIONS,
        ).alias("label"),
        F.regexp_extract("value", pattern, 2).alias("line"),
    ).select("label.*", "line")
