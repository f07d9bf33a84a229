"""Byte-level BPE: encode text to token ids and decode token ids to bytes.

Text is pre-tokenised into *pieces* by a pattern, and BPE merges are applied within each piece. Long
texts are split into overlapping chunks that are pre-tokenised in separate tasks. A chunk may start
mid-piece, but its boundaries quickly realign with those of the previous chunk, so their first
shared boundary is used as a split point. The spans between split points are then encoded in
parallel. Texts that fit in a single chunk are encoded without a shuffle.
"""

import base64
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runsheet.functions.arrays import let
from runsheet.llm.batches import make_batch_udf, encode_utf8
from runsheet.llm.documents import (
    document_key,
    text_or_empty,
    with_lookup_columns,
    with_struct_fields,
)
from runsheet.llm.pieces import character_kinds, piece_starts
from runsheet.session import get_shuffle_partitions

# Splitting a contraction can create false boundaries, but only this close to the chunk edge.
BOUNDARY_MARGIN_CHARS = 3
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_CACHED_CHARS = 4_000_000


class Vocabulary:
    """A BPE vocabulary loaded from a rank file and broadcast, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        """Load a file with one Base64 token and rank per line, by default from $TOKENIZER_DIR."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        lines = (
            line.partition(b" ") for line in path.read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # A match-all pattern disables tiktoken's pre-tokenisation, so it only applies merges.
        encoder = tiktoken.Encoding(
            path.stem, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.kinds = spark.sparkContext.broadcast(character_kinds())
        self.merger = spark.sparkContext.broadcast(encoder)
        self.tokens = spark.sparkContext.broadcast(tokens)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Tokenise each full `text` into `token_ids`. Null or empty text gives an empty array.

    The ids do not depend on `chunk_chars` or `overlap`: if a piece is so long that adjacent chunks
    share no boundary, they are encoded together. Special tokens are treated as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    if not BOUNDARY_MARGIN_CHARS < overlap <= chunk_chars:
        raise ValueError(
            f"The overlap must exceed {BOUNDARY_MARGIN_CHARS} characters and fit in a chunk"
        )
    spark = docs.sparkSession
    encode_udf = _make_encode_udf(spark, vocabulary)
    is_long = F.length(text_or_empty()) > chunk_chars
    chunks = _split_into_chunks(docs.filter(is_long), chunk_chars, overlap)
    spans = _align_chunk_boundaries(chunks, vocabulary.kinds, chunk_chars, overlap)
    ids_by_doc = (
        spans.repartition(get_shuffle_partitions(spark), "key", "span")
        .select(
            "key", F.struct("span", encode_udf("text").alias("ids")).alias("encoded")
        )
        .groupBy("key")
        .agg(F.flatten(F.sort_array(F.collect_list("encoded"))["ids"]).alias("ids"))
    )
    long_docs = with_lookup_columns(
        docs.filter(is_long),
        document_key(),
        ids_by_doc,
        lambda row: {"token_ids": row["ids"]},
    )
    return (
        docs.filter(~is_long)
        .withColumn("token_ids", encode_udf("text"))
        .union(long_docs)
    )


def decode(df: DataFrame, vocabulary: Vocabulary, *, pack: bool = False) -> DataFrame:
    """Add `decoded`, the concatenated raw bytes of the tokens in `token_ids`.

    The bytes may not be valid UTF-8, since a token can end mid-character. The result is null if the
    array is null or contains a null or out-of-vocabulary id. With `pack`, arrays that decode
    successfully are also added as `packed_ids`: little-endian unsigned 32-bit integers.
    """
    tokens = vocabulary.tokens
    names = ["token_ids", "decoded", "packed_ids"][: 2 + pack]

    def decode_batch(id_lists: pa.ListArray) -> pa.StructArray:
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens.value)))
        token_bytes = tokens.value.take(pc.if_else(in_range, ids, None))
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b""
        )
        decoded = pc.if_else(id_lists.is_valid(), concatenated, None)
        packed = (
            [pc.if_else(decoded.is_valid(), _pack_lists(id_lists), None)]
            if pack
            else []
        )
        return pa.StructArray.from_arrays([id_lists, decoded, *packed], names)

    # Pass the ids through the UDF; otherwise Spark would re-run `encode` for each reference.
    schema = ", ".join(
        ["token_ids array<int>", *(f"{name} binary" for name in names[1:])]
    )
    return with_struct_fields(
        df, make_batch_udf(df.sparkSession, schema, decode_batch)("token_ids")
    )


def _pack_lists(id_lists: pa.ListArray) -> pa.BinaryArray:
    buffers = (
        4 * id_lists.offsets.to_numpy(),
        id_lists.values.fill_null(0).to_numpy().astype("<u4"),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, *map(pa.py_buffer, buffers)]
    )


class _PieceCache(dict):
    """Per-task cache mapping pieces to packed token ids. Cleared when full."""

    chars = 0

    def __init__(self, encoder):
        self.merger = encoder

    def __missing__(self, piece: str) -> bytes:
        if self.chars > MAX_CACHED_CHARS:
            self.clear()
            self.chars = 0
        self.chars += len(piece)
        self[piece] = ids = array(
            "i", self.merger.value.encode_ordinary(piece)
        ).tobytes()
        return ids


def _make_encode_udf(spark: SparkSession, vocabulary: Vocabulary):
    cache = _PieceCache(vocabulary.merger)
    char_classes = vocabulary.kinds

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        pretokenised = [
            _pretokenise(text.decode(errors="replace"), char_classes.value)
            for text in encode_utf8(texts)
        ]
        pieces = pa.concat_arrays(pretokenised).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array([cache[piece] for piece in unique_pieces], pa.binary()).take(
            pieces.indices
        )
        # The data buffer already holds every text's ids in order, so only offsets are needed.
        _, piece_offsets, ids = packed.buffers()
        offsets = (
            np.frombuffer(piece_offsets, np.int32)[
                np.cumsum([0, *map(len, pretokenised)])
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(ids, np.int32, offsets[-1])
        )

    return make_batch_udf(spark, "array<int>", encode_batch)


def _pretokenise(text: str, char_classes: np.ndarray) -> pa.StringArray:
    utf8 = text.encode()
    char_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(
        char_offsets[piece_starts(text, char_classes)], len(utf8)
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, utf8))
    )


def _split_into_chunks(docs: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into chunks that each overlap the next, and repartition by chunk."""

    def add_overlap(parts: Column) -> Column:
        def extend_part(part: Column, index: Column) -> Column:
            return F.concat_ws(
                "", part, F.substring(F.get(parts, index + 1), 1, overlap)
            )

        return F.transform(parts, extend_part)

    # Split in a single pass. `substring` would rescan from the start of the text for each chunk.
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(let(parts, add_overlap)).alias("number", "chunk"))
        .repartition(get_shuffle_partitions(docs.sparkSession), "key", "number")
        .distinct()
    )


def _align_chunk_boundaries(
    chunks: DataFrame, char_classes: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the `text` between split points, with `span` as the index of its first chunk."""

    def find_boundaries(texts: pa.Array) -> Iterator[tuple[list[int], list[int]]]:
        for chunk in texts.to_pylist():
            starts = piece_starts(chunk, char_classes.value)
            tail = starts[
                (starts >= chunk_chars) & (starts <= len(chunk) - BOUNDARY_MARGIN_CHARS)
            ].tolist()
            # Whitespace splitting depends on the following text, so a span must not end in it.
            candidates = [
                pos - chunk_chars for pos in tail if not chunk[pos - 1].isspace()
            ]
            yield starts[starts < overlap].tolist(), candidates

    boundaries_udf = make_batch_udf(
        chunks.sparkSession, "head array<int>, tail array<int>", find_boundaries
    )
    doc_window = Window.partitionBy("key").orderBy("number")
    chunk_index = F.col("number")
    split_point = F.col("seam")
    body = F.substring("chunk", 1, chunk_chars)
    shared_boundary = F.array_min(
        F.array_intersect("edges.head", F.lag("edges.tail").over(doc_window))
    )
    preceding = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    split_offset = F.coalesce(split_point, F.lit(chunk_chars))
    segments = F.array(
        F.struct(
            F.col("open_span").alias("span"), F.left(body, split_offset).alias("part")
        ),
        F.struct(
            chunk_index.alias("span"), F.substr(body, split_offset + 1).alias("part")
        ),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("number", "part")))["part"]
    return (
        chunks.withColumn("edges", boundaries_udf("chunk"))
        .withColumn("seam", F.when(chunk_index == 0, 0).otherwise(shared_boundary))
        .withColumn(
            "open_span",
            F.max(F.when(split_point.isNotNull(), chunk_index)).over(preceding),
        )
        .select("key", "number", F.inline(segments))
        .filter(F.col("part") != "")
        .groupBy("key", "span")
        .agg(F.concat_ws("", sorted_parts).alias("text"))
    )
