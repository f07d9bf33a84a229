"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Each document is sketched once, and documents with identical shingle sets are deduplicated.
2. A sketch has several *half keys*, each combining a few minhashes. Each pair forms the key of one
   LSH table, so `n` half keys give `n(n-1)/2` tables. This is the tensoring of Andoni and Indyk, as
   analysed by Christiani, "Fast Locality-Sensitive Hashing Frameworks" (2019).
3. A bucket's *pivot* is its document with the smallest ID. Buckets with the same pivot are merged
   into one *candidate group*, which covers every candidate pair without repeating it per table.
4. Members are verified against their pivot, which connects a group of duplicates in linear time.
5. Members of a group that remain in different components are compared exactly, in bounded tiles.

Buckets are not capped, pairs are not materialised, and every edge is verified on the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.llm.batches import make_batch_udf, batch_by_bytes, encode_utf8
from runsheet.llm.documents import with_lookup_columns
from runsheet.llm.set_links import find_cross_component_edges, parity, find_pivot_edges
from runsheet.llm.words import (
    WHITESPACE_TRANSLATION,
    CHUNK_BYTES,
    mix,
    run_starts,
    shingle_hashes,
    word_hashes,
)
from runsheet.operators.components import connected_components
from runsheet.operators.joins import join_lookup, broadcast_if_small
from runsheet.session import materialise_parquet


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: `halves` half keys of `rows` minhashes each.

    The defaults give 496 tables with 8-minhash keys from 128 minhashes; standard banding would need
    3,968. The false negative rate is about one in a million at similarity 0.8, and lower above it.
    """

    halves: int = 32
    rows: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (fewer than two half keys match)."""
        p_match = similarity**self.rows
        return (1 - p_match) ** (self.halves - 1) * (
            1 - p_match + self.halves * p_match
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half keys per set of shingle hashes. All sets must be non-empty."""
        shingles = (mix(np.concatenate(sets).view(np.uint64)) >> 32).astype(np.uint32)
        offsets = np.cumsum([0, *map(len, sets[:-1])])
        seeds = np.arange(1, self.rows * self.halves + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit values.
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * factor, offsets)
                for factor in np.uint32(mix(seeds) | 1)
            ]
        )
        keys = mix(seeds[: self.halves, None])
        for row in minhashes.reshape(self.rows, self.halves, len(sets)):
            keys = mix(keys + row)
        return np.ascontiguousarray(keys.T).view(np.int64)


def group_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80, banding: Banding = Banding()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Each text becomes a set of `width`-word shingles, split on ASCII whitespace and with A-Z
    lower-cased; a shorter text is one shingle. Documents are linked if their Jaccard similarity is
    at least `percent`. `component_id` is the smallest ID in the connected component, and only that
    document is kept.

    Null texts and texts without words are never linked. Rows with the same ID count as one
    document, linked through any of its texts. A row with a null ID has no component and is kept.
    """
    sketches = materialise_parquet(_minhash_sketches(docs, width, banding), "sketches")
    distinct_sets = materialise_parquet(
        sketches.filter((F.col("size") > 0) & F.col("id").isNotNull())
        .groupBy("fingerprint", "size", "halves")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    members = materialise_parquet(_candidate_groups(distinct_sets), "neighbourhoods")
    sets = materialise_parquet(_candidate_sets(docs, members, width), "candidate-sets")

    exact_pivots = distinct_sets.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("id").alias("pivot")
    )
    exact_edges = join_lookup(sketches, exact_pivots, ["fingerprint"], "inner").select(
        "pivot", "id"
    )
    components = connected_components(
        exact_edges.union(find_pivot_edges(members, sets, percent)), "pivot", "id"
    )
    cross_edges = find_cross_component_edges(
        _assign_components(members, "id", components), sets, percent
    )
    merged = connected_components(cross_edges, "left", "right")
    return _assign_components(
        _assign_components(sketches, "id", components), "component", merged
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document per `group_near_duplicates` group, and deduplicate its repeated rows."""
    groups = materialise_parquet(
        group_near_duplicates(docs, **options), "duplicate-groups"
    )
    duplicates = materialise_parquet(
        groups.groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1)),
        "surplus-documents",
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.unionByName(deduplicated)


def _shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    for words in word_hashes(texts, WHITESPACE_TRANSLATION):
        shingles = np.sort(shingle_hashes(words, min(width, len(words) or 1)))
        yield shingles[run_starts(shingles)]


def _minhash_sketches(docs: DataFrame, width: int, banding: Banding) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Iterator[tuple]:
        for chunk in batch_by_bytes(encode_utf8(texts), 2 * CHUNK_BYTES):
            sets = list(_shingle_sets(chunk, width))
            keys = banding.half_keys(
                [s if len(s) else np.zeros(1, np.int64) for s in sets]
            )
            for shingles, half_keys in zip(sets, keys):
                yield len(shingles), blake2b(
                    shingles, digest_size=16
                ).digest(), half_keys

    schema = "size long, fingerprint binary, halves array<long>"
    sketch_col = make_batch_udf(docs.sparkSession, schema, sketch_batch)("text")
    return docs.select(F.col("doc_id").alias("id"), sketch_col.alias("of")).select(
        "id", "of.*"
    )


def _shared_half_keys(distinct_sets: DataFrame) -> DataFrame:
    """Return each set's shared half keys, with the key's minimum ID (`least`) and `tight` flag.

    Most half keys are unique to one set and cannot form a shared bucket. A half key is tight if at
    least half of its other sets share a second half key, and thus a bucket, with the `least` set.
    """
    half_keys = distinct_sets.select("id", "size", F.explode("halves").alias("half"))
    shared_count = F.count("*").over(Window.partitionBy("id", "size", "least"))
    shared = join_lookup(
        half_keys, _min_id_per_shared_key(half_keys, "half", "least"), ["half"], "inner"
    )
    shared = materialise_parquet(
        shared.withColumn("in_bucket", shared_count > 1), "shared-halves"
    )
    tight_flags = (
        shared.filter(F.col("id") != F.col("least"))
        .groupBy("half")
        .agg((2 * F.count_if("in_bucket") >= F.count("*")).alias("tight"))
    )
    return join_lookup(shared, tight_flags, ["half"], "inner")


def _candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return distinct (`pivot`, `id`, `size`) rows such that sets in the same bucket share a pivot.

    The tables of a tight half key would repeatedly produce the same pivot, so its sets are assigned
    to that pivot directly. Bucket keys are built only from the remaining half keys.
    """
    half_keys = _shared_half_keys(distinct_sets)
    keys = _lsh_buckets(half_keys.filter(~F.col("tight")))
    bucketed = join_lookup(
        keys, _min_id_per_shared_key(keys, "bucket", "pivot"), ["bucket"], "inner"
    )
    return (
        bucketed.select("pivot", "id", "size")
        .union(half_keys.filter("tight").select("least", "id", "size"))
        .filter(F.col("id") != F.col("pivot"))
        .distinct()
    )


def _lsh_buckets(half_keys: DataFrame) -> DataFrame:
    """Return one `bucket` for each pair of a set's half keys."""
    later_keys = F.slice("halves", F.col("at") + 2, F.size("halves"))
    keys_by_set = half_keys.groupBy("id", "size").agg(
        F.sort_array(F.collect_set("half")).alias("halves")
    )
    return (
        materialise_parquet(keys_by_set.filter(F.size("halves") > 1), "loose-halves")
        .select("*", F.posexplode("halves").alias("at", "first"))
        .select("id", "size", "first", F.explode(later_keys).alias("second"))
        .select("id", "size", F.xxhash64("first", "second").alias("bucket"))
    )


def _min_id_per_shared_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum `id` for each key that appears in more than one row."""
    key_stats = df.groupBy(key).agg(
        F.min("id").alias(name), F.count("*").alias("count")
    )
    return key_stats.filter(F.col("count") > 1).drop("count")


def _candidate_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Recompute shingle sets for candidates only, since sets take more storage than their texts."""
    candidate_ids = members.select(
        F.explode(F.array("pivot", "id")).alias("doc_id")
    ).distinct()
    candidate_ids = broadcast_if_small(materialise_parquet(candidate_ids, "candidates"))

    def shingle_batch(texts: pa.Array) -> Iterator[tuple]:
        return (
            (len(s), parity(s), s) for s in _shingle_sets(encode_utf8(texts), width)
        )

    schema = "size long, parity array<long>, shingles array<long>"
    set_col = make_batch_udf(docs.sparkSession, schema, shingle_batch)("text")
    texts = docs.select("doc_id", "text").join(candidate_ids, "doc_id", "left_semi")
    return texts.select(F.col("doc_id").alias("id"), set_col.alias("of")).select(
        "id", "of.*"
    )


def _assign_components(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Set `component` by looking up `node_col`. A node with no edges is its own component."""

    def resolve_component(matched: Column) -> dict[str, Column]:
        return {"component": F.coalesce(matched["component"], node_col)}

    return with_lookup_columns(
        df, F.col(node_col), components.toDF("key", "component"), resolve_component
    )
