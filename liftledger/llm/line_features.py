"""Language-independent feature extraction for lines of text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftledger.llm.batches import flatten_bytes, is_run_start, split_lines, split_words
from liftledger.llm.repetition import (
    count_by_text,
    in_repeated_window,
    is_repeat_occurrence,
)

_SENTENCE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS)
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, _SENTENCE_MARKS, _SYMBOLS)

N_FEATURES = 11


class LineFeatures(NamedTuple):
    """The ``features``, source text index (``owners``) and length in characters of each non-blank line."""

    features: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    lines = split_lines(texts)
    trimmed_lines = pc.ascii_trim_whitespace(lines.distinct).take(lines.codes)
    data, offsets = flatten_bytes(trimmed_lines)
    words = split_words(trimmed_lines)
    byte_lengths = np.diff(offsets)
    n_words = count_by_text(words, None, len(trimmed_lines))

    byte_counts = [
        np.add.reduceat(_build_byte_mask(byte_class)[data], offsets[:-1], dtype=int)
        for byte_class in _BYTE_CLASSES
    ]
    word_flags = [
        is_repeat_occurrence(words.codes, words.owners),
        ~(is_run_start(words.codes) | is_run_start(words.owners)),
        in_repeated_window(words.codes, lines.owners[words.owners], 3),
    ]
    ratios = [count / byte_lengths for count in byte_counts]
    ratios += [
        count_by_text(words, flags, len(trimmed_lines)) / n_words
        for flags in word_flags
    ]
    features = [
        *np.sqrt(ratios),
        np.log(n_words) / 4,
        np.log(byte_lengths / n_words) - 2,
        _build_byte_mask(".?!")[data[offsets[1:] - 1]],
        is_repeat_occurrence(lines.codes, lines.owners),
    ]
    return LineFeatures(
        np.column_stack(features),
        lines.owners,
        pc.utf8_length(trimmed_lines).to_numpy(),
    )


def add_neighbour_features(
    features: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Concatenate a bias term, each line's features, and those of the previous and next lines.

    At the start or end of a text, the line's own features replace those of the missing neighbour.
    """
    line_indices = np.arange(len(text_indices))
    is_first_line = is_run_start(text_indices)
    prev_indices = line_indices - ~is_first_line
    next_indices = line_indices + ~np.roll(is_first_line, -1)
    return np.column_stack(
        [
            np.ones(len(text_indices)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))
