"""Measure actual run concurrency. A run that overlaps n others for its whole duration scores n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.runs import SHEET_KEYS, all_not_null, succeeded
from runsheet.operators.intervals import overlaps
from runsheet.plans.settings import with_experiment_settings
from runsheet.session import materialise


def runtime_overlap(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute each run's overlap with runs in its sheet that match on the overlap filter attribute."""
    overlap_filter = F.col("overlap_filter")
    # Filtering on an unknown attribute puts every run in its own group.
    peer_group = (
        F.when(overlap_filter == "functionName", F.col("function_name"))
        .when(overlap_filter == "vmID", F.col("vm_id"))
        .when(overlap_filter != "", F.col("run_id").cast("string"))
    )
    intervals_df = with_experiment_settings(
        _filter_timed_runs(runs), experiments, "overlap_filter"
    ).select(*SHEET_KEYS, peer_group.alias("peers"), "run_id", "start_time", "end_time")
    return overlaps(materialise(intervals_df), [*SHEET_KEYS, "peers"], "run_id").drop(
        *SHEET_KEYS, "peers"
    )


def runtime_overlap_all_runs(runs: DataFrame) -> DataFrame:
    """Compute each run's overlap with all other runs."""
    return overlaps(_filter_timed_runs(runs), [], "run_id")


def _filter_timed_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(succeeded() & all_not_null("start_time", "end_time"))
