"""Vectorized pre-tokenization: find the matches of ``WORD_PATTERN`` in a batch of texts from character classes."""

import numpy as np
import tiktoken

from liftledger.llm.batches import is_run_start

# The pattern's character classes, numbered from 1, and the contraction suffixes it matches after an apostrophe.
_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 1
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Code points at or above this value belong to none of the classes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class (0 for none), using ``tiktoken``'s Unicode version."""
    characters = "".join(
        chr(code_point)
        for code_point in range(_NUM_CLASSIFIED_CODE_POINTS)
        if not 0xD800 <= code_point < 0xE000
    )
    class_table = np.zeros(_NUM_CLASSIFIED_CODE_POINTS, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in enumerate(_CHAR_CLASS_PATTERNS, start=1):
        matcher = tiktoken.Encoding(
            "kinds", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[_decode_code_points(bytes(matcher.encode_ordinary(characters)))] = (
            char_class
        )
    return class_table


def find_pre_token_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries, given the character class table ``kinds``.

    Boundaries fall wherever the class changes, with special handling for a space before a word and for contractions.
    """
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    char_classes = kinds[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    char_classes[non_ascii] = kinds.take(
        _decode_code_points(data[non_ascii].tobytes()), mode="clip"
    )[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    is_boundary = np.append(is_run_start(char_classes), True) | is_text_boundary

    # Split off the last character of a whitespace run that precedes other text. A space joins the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITESPACE_CLASS) & is_boundary[1:] & ~is_text_boundary[1:]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
