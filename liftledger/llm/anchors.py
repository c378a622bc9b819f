"""Minimizer-based text segmentation, which puts identical byte windows in segments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of a fixed shorter length. It depends only
on the window's content, and adjacent windows usually share it. A segment is a run of windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from liftledger.llm.batches import concat_ranges, is_run_start
from liftledger.llm.suffix_buckets import ALL_PHASES, GRAM_BYTES

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed per chunk, chosen so that the arrays fit in the CPU cache.
_CHUNK_WINDOWS = 2**15
# Only periodic text produces longer runs.
_MAX_RUN_LENGTH = 4096


class Segments(NamedTuple):
    """Per-segment arrays of start offset, window count, anchor hash and phase (the anchor's offset modulo 8).

    The phase is ``ALL_PHASES`` if the anchor occurs at multiple positions in the segment.
    """

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    phases: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> Segments:
    """Assign every ``length``-byte window that does not cross a text boundary to exactly one segment."""
    if len(data) < length:
        return Segments(*(np.zeros(0, np.int64) for _ in Segments._fields))
    chunk_runs = [
        _find_anchor_runs(
            data[start : start + _CHUNK_WINDOWS + length - 1],
            start,
            length,
            anchor_length,
        )
        for start in range(0, len(data) - length + 1, _CHUNK_WINDOWS)
    ]
    run_starts, anchors, first_pos, last_pos = _merge_adjacent_runs(
        *map(np.concatenate, zip(*chunk_runs, strict=True))
    )

    boundaries = np.sort(
        np.concatenate(
            [run_starts, offsets, np.maximum(offsets[1:] - length + 1, offsets[:-1])]
        )
    )
    boundaries = boundaries[is_run_start(boundaries)]
    starts, ends = boundaries[:-1], boundaries[1:]
    in_bounds = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    segment_counts = np.where(in_bounds, -((starts - ends) // _MAX_RUN_LENGTH), 0)
    starts = concat_ranges(starts, segment_counts, _MAX_RUN_LENGTH)
    ends = np.repeat(ends, segment_counts)

    run_idx = np.searchsorted(run_starts, starts, "right") - 1
    phases = np.where(
        first_pos[run_idx] == last_pos[run_idx],
        (first_pos[run_idx] - starts) % GRAM_BYTES,
        ALL_PHASES,
    )
    return Segments(
        starts,
        np.minimum(ends - starts, _MAX_RUN_LENGTH),
        anchors[run_idx].view(np.int64),
        phases,
    )


def _find_anchor_runs(
    chunk: np.ndarray, offset: int, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    hashes = _sliding_reduce(
        (chunk + np.uint64(1)) * _HASH_MULTIPLIER, anchor_length, _mix_hashes
    )
    # Pack each hash's position into its low bits so that the window minimum also gives the argmin.
    position_mask = np.uint64(2 ** (_CHUNK_WINDOWS + length).bit_length() - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(packed_hashes, length - anchor_length + 1, np.minimum)
    starts = np.flatnonzero(is_run_start(minimizers))
    positions = (minimizers[starts] & position_mask).view(np.int64)
    return _merge_adjacent_runs(
        offset + starts, hashes[positions], offset + positions, offset + positions
    )


def _merge_adjacent_runs(
    starts: np.ndarray, anchors: np.ndarray, first_pos: np.ndarray, last_pos: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs that share an anchor, keeping the anchor's first and last positions."""
    is_start = is_run_start(anchors)
    return (
        starts[is_start],
        anchors[is_start],
        first_pos[is_start],
        last_pos[np.roll(is_start, -1)],
    )


def _sliding_reduce(values: np.ndarray, width: int, reduce_fn) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = reduce_fn(values[:-step], values[step:])
        covered_width = covered_width + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(29)
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed
