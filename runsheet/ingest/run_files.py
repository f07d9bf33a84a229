"""Parse and validate result files, and profile the attributes of their run records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import (
    as_decimal,
    as_double,
    as_text,
    is_nested,
    is_number,
    parse_record,
)
from runsheet.functions.runs import all_not_null
from runsheet.functions.text import null_if_empty
from runsheet.operators.joins import join_lookup, join_lookup_salting_nulls
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.session import materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import write_plain

FOLDER_KEYS = ["experiment_id", "folder"]


def is_json_file() -> Column:
    """Return whether the file has the `.json` extension used for run records."""
    return F.col("file_name").endswith(".json")


def is_top_level() -> Column:
    """Return whether the file is at the top level of its folder."""
    return ~F.col("file_name").contains("/")


def is_readable() -> Column:
    """Return whether `with_records` successfully parsed a record."""
    return F.col("record").isNotNull()


def attribute(name: str) -> Column:
    """Return the raw literal of an attribute in the `record` column."""
    return F.col("record")[name]


def with_records(files: DataFrame, only: Column | None = None) -> DataFrame:
    """Add a parsed `record` column, null if parsing fails or the file does not match `only`."""
    body = F.col("body") if only is None else F.when(only, F.col("body"))
    return with_columns_evaluated_once(files, record=parse_record(body))


def record_status() -> Column:
    """Return 'ok' for a JSON file containing a record with a version, or the failure reason."""
    return (
        F.when(~is_json_file(), "other_type")
        .when(null_if_empty("body").isNull(), "empty")
        .when(~is_readable(), "unreadable")
        .when(attribute("version").isNull(), "no_version")
        .otherwise("ok")
    )


def audit_files(files: DataFrame, output: str) -> DataFrame:
    """Assign each file a validation status, quarantine invalid files, and detect duplicates.

    `copy_of` is the lowest ID of a valid file with the same experiment and body. Bodies are
    compared by SHA-256, so they are parsed once and never shuffled.
    """
    parse_status = record_status()
    start = attribute("startTime")
    end = attribute("endTime")
    status = (
        F.when(~is_top_level(), "nested")
        .when(parse_status != "ok", parse_status)
        .when(~is_number(attribute("runtime")), "bad_runtime")
        .when(
            F.coalesce(*(cast(end) < cast(start) for cast in (as_decimal, as_double))),
            "bad_times",
        )
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    audited = materialise(
        with_records(files)
        .withColumn("status", status)
        .withColumns(
            {
                "attributes": F.when(is_readable(), F.size("record")),
                "digest": F.when(is_valid, F.unhex(F.sha2("body", 256))),
                "body": F.when(~is_valid, F.col("body")),
            }
        )
        .drop("record")
    )
    with Folder(files.sparkSession, output).next_edition() as staging_dir:
        write_plain(
            audited.filter(~is_valid).drop("digest"), staging_dir / "quarantine"
        )

    dedup_keys = ["experiment_id", "digest"]
    duplicate_groups = (
        audited.filter(is_valid)
        .groupBy(*dedup_keys)
        .agg(F.min("file_id").alias("original"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    return join_lookup_salting_nulls(
        audited, duplicate_groups, dedup_keys, identity=["file_id"]
    ).select(
        "file_id",
        "status",
        "attributes",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def attribute_catalog(files: DataFrame) -> DataFrame:
    """Count occurrences and value types per language and attribute, and flag the numeric
    attributes that can be averaged."""
    literal = F.col("literal")
    attribute_counts = materialise(
        with_records(files.filter(is_json_file()))
        .filter(is_readable())
        .withColumn("lang", as_text(attribute("lang")))
        .select(
            "lang",
            F.posexplode_outer("record").alias("position", "attribute", "literal"),
        )
        .groupBy("lang", "attribute")
        .agg(
            F.count("*").alias("present"),
            F.count_if(literal.isNull()).alias("nulls"),
            F.count_if(is_nested(literal)).alias("nested"),
            F.count_if(is_number(literal)).alias("numbers"),
            # Count each run at its first attribute to avoid parsing all files a second time.
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("opened"),
        )
    )
    run_counts = attribute_counts.groupBy("lang").agg(F.sum("opened").alias("runs"))
    numeric_count = F.col("numbers")
    present_count = F.col("present")
    return join_lookup(
        attribute_counts.filter(all_not_null("attribute")), run_counts, ["lang"]
    ).select(
        "lang",
        "attribute",
        "present",
        (F.col("runs") - present_count).alias("missing"),
        "nulls",
        "nested",
        "numbers",
        ((numeric_count > 0) & (numeric_count + F.col("nulls") == present_count)).alias(
            "is_numeric"
        ),
    )
