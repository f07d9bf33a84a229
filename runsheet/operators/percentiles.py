"""Exact percentiles and summary statistics without collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer_divide
from runsheet.operators.joins import join_lookup
from runsheet.operators.ordered import ordered_scan
from runsheet.session import materialise


def describe_groups(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute `n`, `mean`, `stddev`, `minimum`, each `p<percent>` and `maximum` per group.

    Nulls are ignored, and percentiles are interpolated linearly between neighbouring values.
    Values are first reduced to frequency counts; the cumulative count then gives the range of
    ranks that each distinct value covers.
    """
    value = F.col(column)
    frequency = F.col("count")
    n = F.col("n")
    value_counts = materialise(
        df.filter(value.isNotNull()).groupBy(*keys, column).count()
    )
    group_stats = value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("through") > rank, value)).cast("double")

    def interpolate_percentile(percent: int) -> Column:
        rank_hundredths = (n - 1) * percent
        lower = value_at(integer_divide(rank_hundredths, 100))
        upper = value_at(integer_divide(rank_hundredths + 99, 100))
        return (lower + (upper - lower) * (rank_hundredths % 100) / 100).alias(
            f"p{percent}"
        )

    sum_of_squares = F.sum((value - F.col("mean")) ** 2 * frequency)
    return (
        join_lookup(
            ordered_scan(value_counts, keys, [column], totals={"through": frequency}),
            group_stats,
            keys,
        )
        .groupBy(*keys, "n", "mean")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("stddev"),
            F.min(value).alias("minimum"),
            *map(interpolate_percentile, percentiles),
            F.max(value).alias("maximum"),
        )
    )
