"""Vectorised tokenisation and hashing of words and shingles.

Words are compared by 64-bit hashes after lower-casing A-Z. Separators are ASCII, so texts are split
as UTF-8 bytes without being decoded.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from runsheet.llm.batches import batch_by_bytes

SPACE = ord(" ")
# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that lower-cases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def split_words(text: bytes, translation_table: bytes) -> list[bytes]:
    """Split a text into words, in the same order as `word_hashes`."""
    return text.translate(translation_table).split()


def word_hashes(
    texts: Iterable[bytes], translation_table: bytes
) -> Iterator[np.ndarray]:
    """Yield an array of word hashes for each text."""
    for chunk in batch_by_bytes(texts, CHUNK_BYTES):
        joined = b" ".join([b"", *chunk, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(joined, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2]
        hashes = _hash_slices(joined, starts, boundaries[1::2] - starts)
        text_ends = np.cumsum([len(text) + 1 for text in chunk])
        split_indices = np.searchsorted(starts, text_ends).tolist()
        yield from (
            hashes[start:end] for start, end in zip([0, *split_indices], split_indices)
        )


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return a signed hash per shingle of `width` words; empty if there are too few words."""
    num_shingles = max(len(words) - width + 1, 0)
    hashes = words[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO + words[offset : offset + num_shingles]
    return hashes.view(np.int64)


def _hash_slices(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of any length, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content_hash = mix(
            uint64_view[start] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return mix(content_hash + remaining.astype(np.uint64))

    hashes = hash_block(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_indices] - 1) // 8
    slice_ids = np.repeat(long_indices, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    extra_hashes = hash_block(starts[slice_ids] + offsets, lengths[slice_ids] - offsets)
    hashes[long_indices] += np.add.reduceat(
        extra_hashes, np.cumsum(extra_blocks) - extra_blocks
    )
    return hashes
