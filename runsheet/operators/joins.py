"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.session import (
    get_broadcast_row_limit,
    materialise,
    get_rows_per_slice,
    get_shuffle_partitions,
)

MEMBERS_PER_TILE = 500


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    There is no broadcast hint, because `lookup_df` usually grows with the data: adaptive query
    execution broadcasts it if it is small enough, and otherwise splits skewed partitions. That
    split is only possible if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning, which joining on null-safe keys ensures.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_lookup_salting_nulls(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, identity: Sequence[str]
) -> DataFrame:
    """Like `join_lookup`, for when the last key is often null in `df` but never in `lookup_df`.

    Those rows cannot match, so they are salted by `identity` to avoid a skewed partition.
    """
    key_hash = F.xxhash64(keys[-1])
    salt = F.when(F.col(keys[-1]).isNull(), F.xxhash64(*identity)).otherwise(key_hash)
    salted_dfs = df.withColumn("_salt", salt), lookup_df.withColumn("_salt", key_hash)
    return join_lookup(*salted_dfs, [*keys, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows. Expects stored, narrow, fixed-width rows."""
    return (
        F.broadcast(df)
        if df.count() <= get_broadcast_row_limit(df.sparkSession)
        else df
    )


def join_lookup_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    identity: str,
) -> DataFrame:
    """Like `join_lookup`, but salt hot keys for joins followed by expensive per-row work.

    Spark splits skewed partitions by byte size, a poor proxy for that work. Here the `size` column
    of `lookup_df` gives each key's row count. A hot key's lookup row is replicated per salt, and its
    rows in `df` are salted by `identity`. `lookup_df` is read three times, so materialise it first.
    """
    spark = df.sparkSession
    total_rows, max_key_rows = lookup_df.agg(F.sum(size), F.max(size)).first()
    if not total_rows or max_key_rows <= get_rows_per_slice(spark, total_rows):
        return join_lookup(df, lookup_df, keys)
    with_salt_counts = lookup_df.withColumn(
        "_salts", F.ceil(F.col(size) / get_rows_per_slice(spark, total_rows))
    )
    # Safe to broadcast: each hot key exceeds one slice, so there are fewer than `MAX_SLICES`.
    hot_keys = F.broadcast(
        with_salt_counts.filter(F.col("_salts") > 1).select(*keys, "_salts")
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(identity), F.col("_salts")))
    salted_df = join_lookup(df, hot_keys, keys).withColumn("_salt", salt)
    replicated_df = with_salt_counts.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return join_lookup(salted_df, replicated_df, ["_salt", *keys]).drop(
        "_salt", "_salts"
    )


def member_pairs(
    members: DataFrame,
    keys: Sequence[str],
    member_col: str,
    tile_size: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return all member pairs per group as structs `a` and `b`, with `a` < `b` on `member_col`.

    Use only for reports that output the pairs, and pass aggregates with one row per member, never
    raw runs. Each group's self-join is split into tiles of about `tile_size` squared pairs, which
    are shuffled separately to distribute a large group across all tasks.
    """
    members = materialise(members)
    band_counts = (
        members.groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*keys, F.ceil(F.col("count") / tile_size).alias("_bands"))
    )
    banded_df = join_lookup(members, band_counts, keys, "inner")
    member_struct = F.struct(*(name for name in members.columns if name not in keys))
    member_band = F.pmod(F.xxhash64(member_col), F.col("_bands"))
    all_bands = F.explode(F.sequence(F.lit(0), F.col("_bands") - 1))
    tile_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_partitions(members.sparkSession)
    left = banded_df.select(
        *keys,
        member_struct.alias("a"),
        member_band.alias("_row"),
        all_bands.alias("_column"),
    )
    right = banded_df.select(
        *keys,
        member_struct.alias("b"),
        all_bands.alias("_row"),
        member_band.alias("_column"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    return (
        left.repartition(num_partitions, *tile_keys)
        .join(right.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys)
        .filter(F.col("a")[member_col] < F.col("b")[member_col])
        .select(*keys, "a", "b")
    )
