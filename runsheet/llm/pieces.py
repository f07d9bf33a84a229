"""Pre-tokenisation: splitting text into the pieces that byte-level BPE encodes independently.

The pieces are the matches of `PRETOKENISE_PATTERN`. Whether a piece starts at a character depends
only on the classes of that character and its neighbours, so boundary detection is vectorised.
"""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

# The split pattern used with the BPE rank files: contractions, letters, digits, other, whitespace.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
PRETOKENISE_PATTERN = (
    CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Unicode versions differ between libraries, so this uses tiktoken, which the rank files target.
    Encoding all characters with a given split pattern keeps only those that match it.
    """
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    characters = (
        np.arange(len(class_table), dtype="<i4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (WHITE_SPACE, r"\s"),
    ):
        encoder = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[
            _code_points(encoder.decode(encoder.encode_ordinary(characters)))
        ] = char_class
    return class_table


def piece_starts(text: str, class_table: np.ndarray) -> np.ndarray:
    """Return the character offset at which each piece starts."""
    code_points = _code_points(text)
    char_classes = class_table.take(code_points)
    is_whitespace = char_classes == WHITE_SPACE
    is_start = np.ones(len(text) + 1, bool)
    # Split where the character class changes, except that a space prefixes whatever follows it.
    is_start[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # A whitespace character followed by non-whitespace starts a new piece.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:]
    for contraction in re.finditer(CONTRACTIONS, text):
        if is_start[contraction.start()]:
            is_start[contraction.start() + 1], is_start[contraction.end()] = False, True
    return np.flatnonzero(is_start[:-1])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")
