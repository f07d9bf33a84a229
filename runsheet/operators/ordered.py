"""Skew-tolerant row numbers, running totals and lagged values.

A window function sorts each group in a single task. Here, skewed groups are first split into
slices. The window runs within each slice, and a table with one row per slice carries totals and
last values across slice boundaries. With or without slicing, the rows are shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.operators.slices import SliceBoundaries, slice_skewed_groups


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    least: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates and lagged values per group of `keys`, in ascending `order`.

    Each entry in `totals` adds a running sum of non-null values, including the current row and its
    ties. Each entry in `least` adds a running minimum. Each entry in `previous` adds the value
    from the preceding row, which requires `order` to have no ties within a group.

    Skew detection runs eagerly. If `df` is expensive to compute, pass as `like` a cheaper
    DataFrame with the same distribution of key and order columns.
    """
    totals = totals or {}
    least = least or {}
    previous = previous or {}
    spec = _ScanSpec(keys, order, list(totals), list(least), list(previous))
    input_df = df.withColumns({**totals, **least, **previous})
    boundaries = slice_skewed_groups(df if like is None else like, keys, order)
    return (
        spec.sliced_groups(input_df, boundaries)
        if boundaries
        else spec.whole_groups(input_df)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    start: int = 1,
    like: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from `start`, as a bigint column; see `ordered_scan`."""
    numbered_df = ordered_scan(df, keys, order, totals={name: F.lit(1)}, like=like)
    return numbered_df.withColumn(name, F.col(name) + (start - 1))


@dataclass(frozen=True)
class _ScanSpec:
    """A scan's grouping and ordering, and its running sum, running minimum and lag columns."""

    keys: Sequence[str]
    order: Sequence[str]
    totals: Sequence[str]
    least: Sequence[str]
    previous: Sequence[str]

    def whole_groups(self, df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {name: F.sum(name).over(group_window) for name in self.totals}
            | {name: F.min(name).over(group_window) for name in self.least}
            | {name: F.lag(name).over(group_window) for name in self.previous}
        )

    def sliced_groups(self, df: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
        sliced_df = boundaries.sliced(df)
        slice_window = Window.partitionBy("_slice", *self.keys).orderBy(*self.order)
        carry = F.col("_carried")
        output_cols = {}
        for name in self.totals:
            output_cols[name] = F.sum(name).over(slice_window) + F.coalesce(
                carry[name], F.lit(0)
            )
        for name in self.least:
            output_cols[name] = F.least(F.min(name).over(slice_window), carry[name])
        for name in self.previous:
            is_first_row = F.row_number().over(slice_window) == 1
            output_cols[name] = F.when(is_first_row, carry[name]).otherwise(
                F.lag(name).over(slice_window)
            )
        # Each boundary adjoins at most two slices, so `MAX_SLICES` bounds the broadcast size.
        carry_df = F.broadcast(self._carries(sliced_df.filter(boundaries.is_cut())))
        joined_df = sliced_df.join(carry_df, ["_slice", "_group"], "left")
        return joined_df.withColumns(output_cols).drop("_slice", "_group", "_carried")

    def _carries(self, sliced_df: DataFrame) -> DataFrame:
        slice_aggregates = sliced_df.groupBy("_slice", "_group").agg(
            *(F.sum(name).alias(name) for name in self.totals),
            *(F.min(name).alias(name) for name in self.least),
            *(
                F.max_by(name, F.struct(*self.order)).alias(name)
                for name in self.previous
            ),
        )
        group_window = Window.partitionBy("_group").orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in self.totals),
            *(F.min(name).over(preceding_window).alias(name) for name in self.least),
            *(F.lag(name).over(group_window).alias(name) for name in self.previous),
        )
        return slice_aggregates.select("_slice", "_group", carry.alias("_carried"))
