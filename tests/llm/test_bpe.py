"""Tests that chunked BPE encoding matches whole-text encoding and decodes to the original text."""

import base64
import hashlib
import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken

from runsheet.llm import bpe, pieces, queries
from tests.llm.corpus import documents, edge_case_documents
from tests.support import create_df, collect_tuples


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary(spark)


@pytest.fixture(scope="module")
def encode_whole():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=pieces.PRETOKENISE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return reference_encoder.encode_ordinary


def test_piece_starts_match_pretokenise_pattern():
    pattern = regex.compile(pieces.PRETOKENISE_PATTERN)
    char_kinds = pieces.character_kinds()
    for text in map(
        "".join, product(["", "'", "s", "l", "1", "!", " ", "\n"], repeat=5)
    ):
        expected = [match.start() for match in pattern.finditer(text)]
        assert pieces.piece_starts(text, char_kinds).tolist() == expected, text


def assert_round_trip(encoded, vocabulary, encode_whole, expected_count):
    results = collect_tuples(
        bpe.decode(encoded, vocabulary), "text", "token_ids", "decoded"
    )
    assert len(results) == expected_count
    for text, token_ids, decoded in results:
        assert (token_ids, decoded) == (encode_whole(text or ""), (text or "").encode())


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(4, 4), (7, 6), (23, 12)])
def test_chunk_boundaries_do_not_affect_encoding(
    spark, vocabulary, encode_whole, chunk_chars, overlap
):
    fragments = [
        "'",
        "'ll",
        "'re",
        "s",
        "l",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\x1c",
        "\u00a0",
        "\u2028",
    ]
    fragments += [
        "word",
        "é",
        "e\u0301",
        "語",
        "😀",
        "12",
        "½",
        "!",
        "?!",
        "x" * 40,
        " " * 30,
        "<|endoftext|>",
    ]
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    encoded = bpe.encode(
        documents(spark, *texts), vocabulary, chunk_chars=chunk_chars, overlap=overlap
    )
    assert_round_trip(encoded, vocabulary, encode_whole, 300)


def test_handles_edge_case_rows_and_pieces_spanning_chunks(
    spark, vocabulary, encode_whole
):
    long_doc = {"doc_id": None, "text": "a " + "ab" * 40_000 + " b" + "😀." * 30_000}
    docs = edge_case_documents(spark).unionByName(
        documents(spark, long_doc, long_doc), allowMissingColumns=True
    )
    assert_round_trip(bpe.encode(docs, vocabulary), vocabulary, encode_whole, 11)
    assert bpe.encode(documents(spark), vocabulary).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, vocabulary, encode_whole):
    token_id_lists = [encode_whole("😀")[:1], [], None, [1, None], [-1], [10**6]]
    df = create_df(
        spark, "n int, token_ids array<int>", list(enumerate(token_id_lists))
    )
    decoded = [
        value for _, value in collect_tuples(bpe.decode(df, vocabulary), "n", "decoded")
    ]
    assert decoded == [b"\xf0\x9f\x98", b"", None, None, None, None]


def test_sample_document_digests_match_reference(spark, data_folder, encode_whole):
    expected = []
    for row in pq.read_table(data_folder / "sf0.01" / "documents.parquet").to_pylist():
        token_ids = encode_whole(row["text"])
        contents = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            row["text"].encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
    assert collect_tuples(
        queries.bpe_round_trip(spark, str(data_folder / "sf0.01"))
    ) == sorted(expected)


def test_decode_does_not_recompute_encoding(spark, vocabulary, capsys):
    bpe.decode(bpe.encode(edge_case_documents(spark), vocabulary), vocabulary).explain()
    # The UDF appears once for single-chunk texts and once for the spans of longer texts.
    assert capsys.readouterr().out.count("on_batch(text#") == 2
