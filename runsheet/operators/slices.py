"""Range partitioning of skewed groups into slices that can be sorted in parallel.

Boundaries come from a sample whose size depends on the cluster, not on the data. They are
materialised, so slice assignment is deterministic even across task retries. A poor sample makes
slices uneven but cannot affect correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.session import (
    get_hot_group_rows,
    materialise,
    get_rows_per_slice,
    task_count,
)

SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class SliceBoundaries:
    """`count` ascending boundaries (`cuts`) on the sort key `place`, a (`group`, `order`) struct."""

    place: Column
    cuts: Column
    count: int

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_group` and `_slice`, the number of boundaries before the row, by binary search."""
        df = with_columns_evaluated_once(df, _place=self.place, _passed=F.lit(0))
        slice_index = F.col("_passed")
        for stride in (2**power for power in reversed(range(self.count.bit_length()))):
            is_before = F.get(self.cuts, slice_index + (stride - 1)) < F.col("_place")
            df = df.withColumn(
                "_passed",
                F.when(is_before, slice_index + stride).otherwise(slice_index),
            )
        df = with_columns_evaluated_once(
            df, _group=F.col("_place.group"), _slice=slice_index
        )
        return df.drop("_place", "_passed")

    def is_cut(self) -> Column:
        """Check whether a sliced row's group is split, using the boundaries adjoining its slice."""
        lower_group, upper_group = (
            F.get(self.cuts, F.col("_slice") + offset)["group"] for offset in (-1, 0)
        )
        return (lower_group == F.col("_group")) | (upper_group == F.col("_group"))


def slice_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SliceBoundaries | None:
    """Sample `df` and return slice boundaries for its skewed groups, or None if there are none.

    Without `keys`, all rows form one group, which is split regardless of size.
    """
    spark, total_rows = df.sparkSession, df.count()
    if keys and total_rows <= get_hot_group_rows(spark):
        return None
    rows_per_slice = min(
        get_rows_per_slice(spark, total_rows), total_rows // task_count(spark) + 1
    )
    step = min(SAMPLES_PER_SLICE, rows_per_slice)

    def is_slice_boundary(sampled_key: Column, index: Column) -> Column:
        start_key = F.get("sample", index - step)
        return (
            (index % step == 0)
            & (start_key["group"] == sampled_key["group"])
            & (start_key != sampled_key)
        )

    sort_key = F.struct(F.struct(*keys).alias("group"), F.struct(*order).alias("order"))
    boundaries_df = materialise(
        df.select(sort_key.alias("place"))
        .sample(step / rows_per_slice, seed=0)
        .agg(F.sort_array(F.collect_list("place")).alias("sample"))
        .select(F.filter("sample", is_slice_boundary).alias("cuts"))
    )
    num_boundaries = boundaries_df.select(F.size("cuts")).first()[0]
    return (
        SliceBoundaries(sort_key, boundaries_df.scalar(), num_boundaries)
        if num_boundaries
        else None
    )
