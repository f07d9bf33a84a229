"""Row-level helpers for evaluating columns once, repeating rows and deduplicating by key."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.session import task_count

EXPANSION_BLOCK_SIZE = 10_000


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimiser inlines an ordinary column's expression into every filter on it. Generators act
    as an optimisation barrier, so these columns are produced by one that yields a single row.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    with_fields = rows.withColumn("_fields", fields)
    return with_fields.select("*", F.inline(F.array("_fields"))).drop("_fields")


def repeat_rows(rows: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, with a zero-based index in `index_col`.

    Rows are first exploded into blocks and repartitioned, so one row with a very large count is
    not expanded by a single task.
    """
    last_index = count.cast("bigint") - 1
    block_starts = F.sequence(F.lit(0), last_index, F.lit(EXPANSION_BLOCK_SIZE))
    blocks = rows.filter(count > 0).withColumn("_from", F.explode(block_starts))
    block_indices = F.sequence(
        "_from", F.least(F.col("_from") + EXPANSION_BLOCK_SIZE - 1, last_index)
    )
    return (
        blocks.repartition(task_count(rows.sparkSession))
        .withColumn(index_col, F.explode(block_indices))
        .drop("_from")
    )


def _pick_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_fn: Callable[[Column, Column], Column],
    summaries: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in {*keys, *summaries}]
    selected_row = select_fn(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *(expr.alias(name) for name, expr in summaries.items()))
        .select(*keys, "_picked.*", *summaries)
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **summaries: Column
) -> DataFrame:
    """Return each group's first row, adding or replacing columns with the `summaries` aggregates.

    Partial aggregation reduces a large group to one row per task before the shuffle.
    """
    return _pick_row_per_group(rows, keys, order, F.min_by, summaries)


def last_per(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **summaries: Column
) -> DataFrame:
    """Like `first_per_group`, but return each group's last row."""
    return _pick_row_per_group(rows, keys, order, F.max_by, summaries)


def union_arrays_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    arrays: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute the sorted union of each of `arrays` and the sum of each of `totals` per group.

    Intended for arrays of column names, which are identical for most rows of a group. The arrays
    are deduplicated first, so only distinct ones are exploded.
    """
    index = F.col("_index")
    max_length = F.greatest(*map(F.array_size, arrays), F.lit(1))
    return (
        rows.groupBy(*keys, *(expr.alias(name) for name, expr in arrays.items()))
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .withColumn("_index", F.explode(F.sequence(F.lit(0), max_length - 1)))
        .withColumns({name: F.get(name, index) for name in arrays})
        .groupBy(*keys)
        .agg(
            *(F.sort_array(F.collect_set(name)).alias(name) for name in arrays),
            *(F.sum(F.when(index == 0, F.col(name))).alias(name) for name in totals),
        )
    )


def fingerprint(*dfs: DataFrame) -> str:
    """Return a hex checksum of the DataFrames' contents that is independent of row order."""
    hashes = (
        df.select(F.xxhash64(F.lit(index), F.to_json(F.struct("*"))).alias("hash"))
        for index, df in enumerate(dfs)
    )
    hash_sum = reduce(DataFrame.union, hashes).agg(
        F.sum(F.col("hash").cast("decimal(20,0)"))
    )
    return f"{int(hash_sum.first()[0] or 0) % 2**64:016x}"
