"""Detection of repeated words and lines within a text. All comparisons are exact rather than hash-based."""

import numpy as np
import pandas as pd

from liftledger.llm.batches import TextParts


def is_repeat_occurrence(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words or lines that duplicate an earlier one in the same text."""
    pair_ids = _factorize_pairs(text_indices, codes)
    return pair_ids <= np.maximum.accumulate(np.append(-1, pair_ids))[:-1]


def in_repeated_window(
    codes: np.ndarray, text_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the words in any ``window_size``-gram that repeats in its text, first occurrence included."""
    n_windows = max(0, len(codes) - window_size + 1)
    window_ids = text_indices[:n_windows]
    for offset in range(window_size):
        window_ids = _factorize_pairs(window_ids, codes[offset : offset + n_windows])
    is_within_text = text_indices[:n_windows] == text_indices[window_size - 1 :]
    is_repeated = is_within_text & (
        np.bincount(window_ids[is_within_text], minlength=n_windows)[window_ids] > 1
    )
    is_covered = np.zeros(len(codes), bool)
    for offset in range(window_size):
        is_covered[offset : offset + n_windows] |= is_repeated
    return is_covered


def count_by_text(
    parts: TextParts, weights: np.ndarray | None, n_texts: int
) -> np.ndarray:
    """Sum the parts' integer or boolean ``weights`` per text, or count the parts if ``weights`` is None."""
    return np.bincount(parts.owners, weights, n_texts).astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based id, in order of first occurrence."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]
