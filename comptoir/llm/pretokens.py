r"""Vectorised pre-tokenisation: split a batch of texts into the words within which byte-level BPE merges apply.

The words are the matches of the standard regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so array operations can replace the regex.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from comptoir.llm.texts import decode_code_points

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LOOKAHEAD = 3


def build_character_class_table() -> np.ndarray:
    """Map every code point to its character class, using the Unicode version of `tokenizers` rather than Python's."""
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    # Only the first four Unicode planes contain letters, numbers or whitespace.
    code_points = np.arange(4 << 16, dtype=np.uint32)
    all_chars = str(code_points, "utf-32-le", "replace")
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            class_table[start:end] = char_class
    return class_table


def find_word_starts(
    data: np.ndarray,
    offsets: np.ndarray,
    atomic_spans: np.ndarray,
    class_table: np.ndarray,
) -> np.ndarray:
    """Return the byte offsets at which words start in the texts delimited by `offsets`.

    Each byte span in `atomic_spans` is kept as a single word, and its start and end are treated as text boundaries.
    """
    code_points, byte_offsets = decode_code_points(data)
    code_points = np.pad(code_points, (0, _LOOKAHEAD))
    char_classes = class_table.take(code_points)
    atomic_spans = np.searchsorted(byte_offsets, atomic_spans)
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(byte_offsets, offsets)] = is_boundary[
        atomic_spans.ravel()
    ] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a plain space, attach it to the word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_word_start[last_spaces], is_word_start[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    for start, end in atomic_spans:
        is_word_start[start + 1 : end] = False
    return byte_offsets[is_word_start[:-_LOOKAHEAD]]
