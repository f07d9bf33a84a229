"""Grouped reports per iteration, and combined across all iterations of a memory setting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.runs import (
    POOL_KEYS,
    SHEET_KEYS,
    all_not_null,
    host_iteration_label,
    latency,
    succeeded,
)
from runsheet.operators.joins import join_lookup
from runsheet.operators.rows import fingerprint
from runsheet.plans.settings import (
    should_combine_sheets,
    with_defaults,
    with_experiment_settings,
)
from runsheet.reports.categories import (
    GROUP,
    averaged,
    by_category,
    category_columns,
    group_totals,
)
from runsheet.reports.screening import SCREENING, screened
from runsheet.session import run_concurrently, materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import write_keyed
from runsheet.sinks.plain import read_plain, write_sorted

SHEET_CATEGORIES = [
    "cpuType",
    "newcontainer",
    "functionName",
    "functionMemory",
    "containerID",
    "vmID",
    "uuid",
    "zAll",
]


def get_sheet_runs(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the screened successful runs of known experiments, with their requested `categories`."""
    categories = F.array_intersect("output_groups", F.lit(SHEET_CATEGORIES)).alias(
        "categories"
    )
    matched_df = with_experiment_settings(
        runs.filter(succeeded()), experiments, categories, *SCREENING, how="inner"
    )
    return screened(matched_df, SHEET_KEYS)


def count_sheet_runs(runs: DataFrame) -> DataFrame:
    """Count successful and filtered-out runs per sheet in the output of `get_sheet_runs`."""
    return runs.groupBy(*SHEET_KEYS).agg(
        F.count("*").alias("successful"), F.count_if(~F.col("kept")).alias("removed")
    )


def sheet_categories(runs: DataFrame) -> DataFrame:
    """Aggregate the output of `get_sheet_runs` by sheet, category and value.

    The `uuid` category is omitted for sheets with platform-provided container IDs, because it
    would duplicate the `containerID` category.
    """
    is_uuid_category = F.col("category") == "uuid"
    has_container_id = all_not_null("container_id")
    categorised_df = by_category(
        runs.filter("kept"), category_columns(*SHEET_CATEGORIES), "categories"
    )
    totals_df = group_totals(
        categorised_df.filter(~(is_uuid_category & has_container_id)),
        [*SHEET_KEYS, *GROUP],
        runtime=F.col("runtime"),
        round_trip=F.col("round_trip_time"),
        latency=latency(),
    )
    redundant_df = (
        runs.filter(has_container_id)
        .select(*SHEET_KEYS, F.lit("uuid").alias("category"))
        .distinct()
    )
    return averaged(
        join_lookup(totals_df, redundant_df, [*SHEET_KEYS, "category"], "left_anti")
    )


def write_iteration_reports(
    runs: DataFrame, experiments: DataFrame, output: str
) -> DataFrame:
    """Publish per-sheet `raw`, `categories` and `counts` as a new edition and return the categories.

    A retry on the same input reuses the interrupted job's staging folder and writes only the
    missing outputs. The aggregates are computed from the stored raw runs to keep them consistent.
    """
    spark = runs.sparkSession
    with Folder(spark, output).next_edition(
        resume=fingerprint(runs, experiments)
    ) as staging:
        write_raw = partial(
            write_sorted, get_sheet_runs(runs, experiments), keys=SHEET_KEYS
        )
        raw_df = read_plain(staging.publish_once("raw", write_raw))
        report_df = materialise(sheet_categories(raw_df))

        def write_section(name: str, df: DataFrame, keys: list[str]) -> None:
            staging.publish_once(
                name, lambda folder: write_keyed(df, folder, keys, file_format="csv")
            )

        run_concurrently(
            spark,
            partial(write_section, "categories", report_df, [*SHEET_KEYS, *GROUP]),
            partial(write_section, "counts", count_sheet_runs(raw_df), SHEET_KEYS),
        )
    return report_df


def get_pooled_runs(
    runs: DataFrame, experiments: DataFrame, *settings: str
) -> DataFrame:
    """Return successful post-warm-up runs of experiments that combine sheets, with `settings` joined."""
    combining_df = with_defaults(experiments).filter(should_combine_sheets())
    return (
        with_experiment_settings(
            runs.filter(succeeded()),
            combining_df,
            "warmup_buffer",
            *settings,
            how="inner"
        )
        .filter(F.col("iteration") >= F.col("warmup_buffer"))
        .drop("warmup_buffer")
        .withColumn("vm_iteration", host_iteration_label())
    )


def aggregate_pool_categories(runs: DataFrame) -> DataFrame:
    """Aggregate the screened output of `get_pooled_runs` by pool, category and value."""
    categories = category_columns("zAll", "newcontainer") | {
        "iteration": F.col("iteration"),
        "vmID[iteration]": F.col("vm_iteration"),
    }
    categorised_df = by_category(runs.filter("kept"), categories).filter(
        all_not_null("value")
    )
    return averaged(
        group_totals(
            categorised_df,
            [*POOL_KEYS, *GROUP],
            runtime=F.col("runtime"),
            latency=latency(),
        )
    )


def write_combined_reports(
    runs: DataFrame, experiments: DataFrame, output: str
) -> DataFrame:
    """Publish `raw` and `categories` for all pools as a new edition and return the categories."""
    pooled_df = screened(get_pooled_runs(runs, experiments, *SCREENING), POOL_KEYS)
    with Folder(runs.sparkSession, output).next_edition() as staging:
        write_sorted(pooled_df, staging / "raw", SHEET_KEYS)
        report_df = materialise(aggregate_pool_categories(read_plain(staging / "raw")))
        write_keyed(
            report_df, staging / "categories", [*POOL_KEYS, *GROUP], file_format="csv"
        )
    return report_df
