"""Payload inheritance: list payloads override folder payloads, and both override the parent."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.maps import merge_maps, merge_entries_with_origin
from runsheet.functions.runs import all_not_null
from runsheet.operators.joins import join_lookup
from runsheet.operators.ordered import with_row_number
from runsheet.operators.rows import repeat_rows
from runsheet.session import run_concurrently
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain, write_plain


def payload_list(payloads: DataFrame, origin: str = "list") -> DataFrame:
    """Return the readable payloads from `origin`, with a zero-based `position` per experiment."""
    readable = payloads.filter((F.col("origin") == origin) & all_not_null("body"))
    return with_row_number(
        readable.drop("origin"), ["experiment_id"], ["payload_id"], "position", start=0
    )


def inherited_payloads(experiments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return merged payloads in `payload_list` format, with the highest-precedence source's id."""
    return _join_payload_sources(experiments, payloads).select(
        "experiment_id",
        "position",
        F.coalesce("list.payload_id", "folder.payload_id").alias("payload_id"),
        merge_maps("parent_payload", "folder.body", "list.body").alias("body"),
    )


def payload_attributes(experiments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Explode the merged payloads into one row per key, with the `origin` of each value."""
    entries = merge_entries_with_origin(
        parent="parent_payload", folder="folder.body", list="list.body"
    )
    return _join_payload_sources(experiments, payloads).select(
        "experiment_id", F.col("position").cast("int"), F.inline(entries)
    )


def write_prepared_payloads(
    experiments: DataFrame, payloads: DataFrame, output: str
) -> DataFrame:
    """Publish and return `payload_attributes`. Also write counts of `unreadable` payload files."""
    spark = payloads.sparkSession
    attributes = payload_attributes(experiments, payloads)
    unreadable_counts = (
        payloads.filter(~all_not_null("body"))
        .groupBy("experiment_id", "origin")
        .count()
    )
    folder = Folder(spark, output)
    with folder.next_edition() as staging_folder:
        run_concurrently(
            spark,
            partial(write_plain, attributes, staging_folder / "payloads"),
            partial(write_plain, unreadable_counts, staging_folder / "unreadable"),
        )
    return read_plain(folder.current() / "payloads")


def _join_payload_sources(experiments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per merged payload with its sources. Folder payloads, if any, determine the
    row count, and the list is repeated or truncated to match."""
    payload_counts = (
        payloads.filter(all_not_null("body"))
        .groupBy("experiment_id")
        .agg(
            *(
                F.count_if(F.col("origin") == o).alias(f"in_{o}")
                for o in ("list", "folder")
            )
        )
    )
    list_length = F.greatest("in_list", F.lit(1))
    parent_payloads = experiments.select("experiment_id", "parent_payload")
    df = repeat_rows(
        parent_payloads.join(payload_counts, "experiment_id", "left"),
        F.coalesce(F.nullifzero("in_folder"), list_length),
        "position",
    )
    for origin, source_position in (
        ("folder", F.col("position")),
        ("list", F.col("position") % list_length),
    ):
        source = payload_list(payloads, origin).select(
            "experiment_id",
            F.col("position").alias("entry"),
            F.struct("payload_id", "body").alias(origin),
        )
        df = join_lookup(
            df.withColumn("entry", source_position), source, ["experiment_id", "entry"]
        )
    return df
