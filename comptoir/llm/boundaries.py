"""Boundary finders for splitting text, from coarse to fine. Each returns offsets into a UTF-8 byte array.

Boundaries depend only on adjacent characters, so the input can be any slice of a text or several concatenated texts.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np

BoundaryFinder = Callable[[np.ndarray], np.ndarray]

# The last UTF-8 byte of each whitespace character and of the SentencePiece space marker.
_SPACE_LAST_BYTES = bytes(
    {
        chr(code).encode()[-1]
        for code in range(0x3001)
        if chr(code).isspace() or chr(code) == "▁"
    }
)
_WHITESPACE_BYTES = string.whitespace.encode()

# Punctuation that ends a word, which excludes apostrophes and special-token brackets. Carriage return is
# included because some vocabularies treat it as punctuation.
PUNCTUATION = ',.;:!?"()+/=-\r、。，'

# UTF-8 lead bytes for U+5000 to U+8FFF, which are ideographs in every Unicode version.
_IDEOGRAPH_LEAD_BYTES = bytes(range(0xE5, 0xE9))


def sentence_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of line feeds and of whitespace that follows `.`, `!` or `?`."""
    return _find_boundary_offsets(
        _byte_mask(data, b".!?")[:-1] | (data[1:] == ord("\n")),
        _byte_mask(data, _WHITESPACE_BYTES)[1:],
    )


def spaces(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that directly follow a word. These never split a word or a run of whitespace."""
    return _find_boundary_offsets(
        ~_byte_mask(data, _SPACE_LAST_BYTES)[:-1], data[1:] == ord(" ")
    )


def white_space(data: np.ndarray) -> np.ndarray:
    """Return the offset of every ASCII whitespace character."""
    return np.flatnonzero(_byte_mask(data, _WHITESPACE_BYTES))


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of whitespace after a word, digits after a letter, and `PUNCTUATION` after a letter or digit.

    These boundaries also occur in Chinese, Japanese, minified code and encoded data. Only ASCII letters and common
    ideographs count as letters, so the boundaries do not depend on the Unicode version or normalisation form.
    """
    is_letter = _byte_mask(data, string.ascii_letters.encode())
    is_digit = _byte_mask(data, string.digits.encode())
    is_letter[2:] |= _byte_mask(data, _IDEOGRAPH_LEAD_BYTES)[:-2]
    is_punctuation = _byte_mask(data, PUNCTUATION.encode("ascii", "ignore"))
    for first, second, third in (
        char.encode() for char in PUNCTUATION if not char.isascii()
    ):
        candidates = np.flatnonzero(data[:-2] == first)
        is_punctuation[
            candidates[
                (data[candidates + 1] == second) & (data[candidates + 2] == third)
            ]
        ] = True
    is_word_end = (
        ~_byte_mask(data, _SPACE_LAST_BYTES)[:-1] & _byte_mask(data, b" \t\n")[1:]
    )
    is_word_end |= is_letter[:-1] & is_digit[1:]
    is_word_end |= (is_letter[:-1] | is_digit[:-1]) & is_punctuation[1:]
    return np.flatnonzero(is_word_end) + 1


def any_character(data: np.ndarray) -> np.ndarray:
    """Return the offset of every character, as a fallback for operators that tolerate splitting a word."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def splits_any_token(find_boundaries: BoundaryFinder, tokens: Iterable[str]) -> bool:
    """Return whether `find_boundaries` would split any of the tokens."""
    return (
        len(
            find_boundaries(
                np.frombuffer("\x1f".join(["", *tokens]).encode(), np.uint8)
            )
        )
        > 0
    )


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    # Unlike NumPy indexing, `translate` does not upcast every byte to a 64-bit index.
    return np.frombuffer(
        bytearray(data).translate(bytes(byte in values for byte in range(256))), bool
    )


def _find_boundary_offsets(left_mask: np.ndarray, right_mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(left_mask & right_mask) + 1
