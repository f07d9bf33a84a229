"""Reports on the buckets where asynchronous calls write their results."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.numbers import total
from runsheet.functions.records import as_decimal, as_text, is_number
from runsheet.functions.runs import ALL_CATEGORY, ALL_VALUE, all_not_null
from runsheet.ingest.run_files import (
    attribute,
    is_json_file,
    is_readable,
    is_top_level,
    with_records,
)
from runsheet.operators.rows import last_per
from runsheet.reports.categories import GROUP, averaged, by_category
from runsheet.session import run_concurrently, materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import write_named
from runsheet.sinks.plain import write_plain
from runsheet.sinks.stores import Store, keep_all
from runsheet.sources.files import read_run_folders

CATEGORIES = ["cpuType", "newcontainer", "functionMemory"]
SUM_ATTRIBUTES = {
    "sum_newcontainer": "newcontainer",
    "total_runtime": "runtime",
    "total_user_runtime": "userRuntime",
}
OBJECT_COLUMNS = ["modified_at", "folder", "file_name", "file_id"]


def pull_bucket(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Ingest and report on one or more buckets at `location`; see `pull_and_report`."""
    return pull_and_report(read_run_folders(spark, location, "bucket"), output)


def pull_and_report(files: DataFrame, output: str) -> DataFrame:
    """Incrementally ingest new bucket objects, then report on all objects ingested so far.

    Objects are copied to `pulled`, and `reports` gets a new version with one CSV per bucket and the
    counts of skipped objects. The source is never modified. Each copy is stored with the attributes
    that reports need, so no object is parsed twice. If an object was overwritten, only its latest
    version is used.
    """
    spark = files.sparkSession
    store = Store(spark, f"{output}/pulled", objects=keep_all)
    new_objects = store.unseen(
        files.filter(F.col("source") == "bucket"), OBJECT_COLUMNS, "objects"
    )
    store.commit(objects=_with_report_attributes(new_objects))

    objects = store.table("objects").drop("body")
    if store.version > 1:
        objects = last_per(objects, ["file_id"], ["modified_at"])
    report = materialise(_aggregate_bucket_categories(objects.filter("is_run")))
    counts = objects.groupBy("folder").agg(
        F.count_if("is_run").alias("runs"),
        F.count_if(~F.col("is_run")).alias("skipped"),
    )
    with Folder(spark, f"{output}/reports").next_edition() as staging_folder:
        run_concurrently(
            spark,
            partial(
                write_named,
                report,
                staging_folder / "categories",
                "folder",
                GROUP,
                report.columns[1:],
            ),
            partial(write_plain, counts, staging_folder / "counts", "csv"),
        )
    return report


def _with_report_attributes(files: DataFrame) -> DataFrame:
    return with_records(files, only=is_json_file() & is_top_level()).select(
        *files.columns,
        is_readable().alias("is_run"),
        *(as_text(attribute(name)).alias(name) for name in ["uuid", *CATEGORIES]),
        *(_parse_amount(source).alias(name) for name, source in SUM_ATTRIBUTES.items()),
    )


def _parse_amount(name: str) -> Column:
    """Parse a numeric attribute as a decimal. Overflow fails the job instead of counting as 0."""
    overflow_error = F.raise_error(
        F.concat(F.lit(f"{name} is too large for a report in "), "file_name")
    )
    return F.when(
        is_number(attribute(name)),
        F.coalesce(as_decimal(attribute(name)), overflow_error),
    )


def _aggregate_bucket_categories(runs: DataFrame) -> DataFrame:
    categories = {name: F.col(name) for name in CATEGORIES} | {
        ALL_CATEGORY: F.lit(ALL_VALUE)
    }
    totals = (
        by_category(runs, categories)
        .filter(all_not_null("value"))
        .groupBy("folder", *GROUP)
        .agg(
            F.count("*").alias("uses"),
            F.count_distinct("uuid").alias("containers"),
            *(total(name).alias(name) for name in SUM_ATTRIBUTES),
        )
    )
    cold_starts = F.bround("sum_newcontainer", 2).cast("decimal(22,2)")
    return averaged(totals.withColumn("sum_newcontainer", cold_starts))
