"""Exact Jaccard comparison of the sets in a neighbourhood, with its pivot and with each other.

Every comparison has a filter step and a verification step. A set's *parity* is a short bitmap in
which each shingle flips one bit. The Hamming distance between two parities is at most the size of
the sets' symmetric difference, so it prunes most dissimilar pairs with no false negatives: Sandes
et al., "Bitmap Filter" (2020). Only the remaining candidates are shuffled and compared in full.

Members of a neighbourhood's largest component (*settled*) need no comparison with each other. They
and the other members (*loose*) are hash-partitioned into separate blocks of bounded size, and a
*tile* pairs a loose block with one other block. Tiles are shuffled independently, which spreads a
large neighbourhood across all tasks, and a tile returns no more rows than it has members.

Throughout, `members` has (`pivot`, `id`, `size`) and `sets` (`id`, `size`, `parity`, `shingles`).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from runsheet.functions.arrays import array_sum
from runsheet.operators.joins import join_lookup
from runsheet.session import materialise

PARITY_BITS = 2048
BLOCK_SHINGLES = 400_000
BLOCK_MEMBERS = 1000
SLAB_SHINGLES = 2048

_MEMBER = ["pivot", "id", "size", "component"]


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether two sets sharing `overlap` elements reach `percent` Jaccard similarity.

    Avoids division, so it is exact for integers. Arguments may be Spark columns or NumPy arrays.
    """
    return (100 + percent) * overlap >= percent * (size + other_size)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of a set of shingle hashes, as 64-bit words."""
    flip_counts = np.bincount((shingles >> 32) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits(flip_counts % 2).view(np.int64)


def find_pivot_edges(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return (`pivot`, `id`) for the members that are similar to their pivot."""

    def join_set_columns(pairs: DataFrame, *col_names: str) -> DataFrame:
        member_sets = sets.select("id", *col_names)
        pivot_sets = member_sets.toDF("pivot", *(f"pivot_{name}" for name in col_names))
        return join_lookup(
            join_lookup(pairs, pivot_sets, ["pivot"], "inner"),
            member_sets,
            ["id"],
            "inner",
        )

    sizes = (F.col("size"), F.col("pivot_size"))
    id_cols = ["pivot", "id"]
    differing_bits = F.zip_with(
        "parity", "pivot_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    max_overlap = (sum(sizes) - array_sum(differing_bits)) / 2
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    candidates = join_set_columns(members.select(id_cols), "size", "parity").filter(
        meets_jaccard_threshold(max_overlap, *sizes, percent)
    )
    with_shingles = join_set_columns(candidates.select(id_cols), "size", "shingles")
    return with_shingles.filter(
        meets_jaccard_threshold(overlap, *sizes, percent)
    ).select(id_cols)


def find_cross_component_edges(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges (`left`, `right`) connecting each `component` to all with a similar member."""
    candidates = materialise(
        _group_into_tiles(members, sets.select("id", "size", "parity"), F.lit(0))
        .applyInArrow(
            lambda tile: _filter_candidates(tile, percent),
            members.select(_MEMBER).schema,
        )
        .distinct()
    )
    tiles = _group_into_tiles(
        candidates, sets.select("id", "size", "shingles"), F.col("size")
    )
    return tiles.applyInArrow(
        lambda tile: _build_spanning_forest(tile, percent), "left long, right long"
    )


def _group_into_tiles(
    members: DataFrame, set_data: DataFrame, n_shingles: Column
) -> GroupedData:
    weight = F.greatest(n_shingles / BLOCK_SHINGLES * BLOCK_MEMBERS, F.lit(1)).cast(
        "long"
    )
    block_counts = (
        members.groupBy("pivot", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("settled"),
            F.ceil(F.max("weight") / BLOCK_MEMBERS).alias("settled_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_MEMBERS).alias(
                "loose_blocks"
            ),
        )
        .filter(F.col("loose_blocks") > 0)
    )
    # Loose blocks (outside the largest component) are numbered first.
    n_loose = F.col("loose_blocks")
    n_settled = F.col("settled_blocks")
    id_hash = F.xxhash64("id")
    is_loose = F.col("component") != F.col("settled")
    block_id = F.when(is_loose, F.pmod(id_hash, n_loose)).otherwise(
        n_loose + F.pmod(id_hash, n_settled)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_loose, n_loose + n_settled).otherwise(n_loose) - 1
    )
    return (
        join_lookup(
            join_lookup(members, block_counts, ["pivot"], "inner"),
            set_data,
            ["id", "size"],
            "inner",
        )
        .withColumns({"block": block_id, "partner": F.explode(partner_blocks)})
        .filter(F.col("block") != F.col("partner"))
        .select(
            "pivot",
            "component",
            *set_data.columns,
            "block",
            F.least("block", "partner").alias("first"),
            F.greatest("block", "partner").alias("second"),
        )
        .groupBy("pivot", "first", "second")
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into the two sides to compare.

    A loose block is compared with itself only in the tile that it shares with the next block.
    """
    in_first_block = pc.equal(tile["block"], tile["first"])
    needs_self_join = tile["second"][0].as_py() == tile["first"][0].as_py() + 1
    return tile.filter(in_first_block), (
        tile if needs_self_join else tile.filter(pc.invert(in_first_block))
    )


def _reshape_pairwise(
    sides: tuple[pa.Table, pa.Table], name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return column `name` from both sides, shaped for NumPy broadcasting over all pairs."""
    left, right = (side[name].to_numpy().astype(np.int64) for side in sides)
    return left[:, None], right


def _filter_candidates(tile: pa.Table, percent: int) -> pa.Table:
    """Return the members that pass the bitmap filter against a member of another component."""
    sides = _split_tile(tile)
    words = (side["parity"].combine_chunks().flatten().to_numpy() for side in sides)
    left, right = (
        np.unpackbits(w.view(np.uint8)).reshape(-1, PARITY_BITS).astype(np.float32)
        for w in words
    )
    hamming_distances = (
        left.sum(axis=1)[:, None] + right.sum(axis=1) - 2 * left @ right.T
    )
    sizes = _reshape_pairwise(sides, "size")
    is_candidate = meets_jaccard_threshold(
        (sum(sizes) - hamming_distances) / 2, *sizes, percent
    )
    is_candidate &= np.not_equal(*_reshape_pairwise(sides, "component"))
    candidates = (
        side.filter(is_candidate.any(axis=axis)) for side, axis in zip(sides, (1, 0))
    )
    return pa.concat_tables(candidates).select(_MEMBER)


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the components connected by similar sets."""
    sides = _split_tile(tile)
    overlaps = _intersection_sizes(
        *(side["shingles"].combine_chunks() for side in sides)
    )
    rows, columns = np.nonzero(
        meets_jaccard_threshold(overlaps, *_reshape_pairwise(sides, "size"), percent)
    )
    nodes, node_indices = np.unique(
        np.append(*_reshape_pairwise(sides, "component")), return_inverse=True
    )
    roots = nodes[
        _roots(len(nodes), node_indices[rows], node_indices[len(overlaps) + columns])
    ]
    return pa.table({"left": roots[roots != nodes], "right": nodes[roots != nodes]})


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying incidence matrices in chunks."""
    sizes = np.concatenate([side.value_lengths().to_numpy() for side in (left, right)])
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    shingles = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    shingle_ids = shingles.indices.to_numpy()
    n_distinct = len(shingles.dictionary)
    is_left = set_ids < len(left)
    pair_counts = np.bincount(shingle_ids[is_left], minlength=n_distinct)
    pair_counts *= np.bincount(shingle_ids[~is_left], minlength=n_distinct)

    # Most shared shingles occur in just one pair; counting those is cheaper than a matrix product.
    overlaps = np.zeros((len(left), len(right)), np.int64)
    set_by_shingle = np.zeros((2, n_distinct), np.int64)
    set_by_shingle[np.where(is_left, 0, 1), shingle_ids] = set_ids
    np.add.at(
        overlaps,
        (
            set_by_shingle[0, pair_counts == 1],
            set_by_shingle[1, pair_counts == 1] - len(left),
        ),
        1,
    )

    is_multi_pair = (pair_counts > 1)[shingle_ids]
    set_ids = set_ids[is_multi_pair]
    columns = (np.cumsum(pair_counts > 1) - 1)[shingle_ids[is_multi_pair]]
    n_columns = np.count_nonzero(pair_counts > 1)
    for start in range(0, n_columns, SLAB_SHINGLES):
        chunk = np.zeros(
            (len(sizes), min(SLAB_SHINGLES, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + SLAB_SHINGLES)
        chunk[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (chunk[: len(left)] @ chunk[len(left) :].T).astype(np.int64)
    return overlaps


def _roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
