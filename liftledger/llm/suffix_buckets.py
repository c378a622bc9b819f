"""Find repeated byte windows by bucket-pointer refinement of a sparse suffix array.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007). Suffixes are first
bucketed by their leading eight bytes, and each position points to its suffix's bucket. A bucket is split by sorting it
on the pointers at a later offset. Each pass reads the updated pointers, so the sorted prefix length doubles every
time. Suffixes in singleton buckets are fully sorted and are dropped from later passes.
"""

from typing import NamedTuple

import numpy as np

from liftledger.llm.batches import concat_ranges, is_run_start

GRAM_BYTES = 8
ALL_PHASES = -1


class _Buckets(NamedTuple):
    """Byte ``positions`` grouped by bucket, with the corresponding bucket ids in ``numbers`` in ascending order."""

    positions: np.ndarray
    numbers: np.ndarray

    def where(self, wanted: np.ndarray) -> "_Buckets":
        return _Buckets(self.positions[wanted], self.numbers[wanted])

    def refined(self, keys: np.ndarray) -> "_Buckets":
        """Split the buckets by ``keys`` (one per position) and drop singleton buckets."""
        positions = self.positions.copy()
        keys = keys.copy()
        is_bucket_start = is_run_start(self.numbers)
        needs_split = np.zeros(self.numbers.max(initial=0) + 1, bool)
        needs_split[self.numbers[is_run_start(keys) & ~is_bucket_start]] = True
        split_indices = np.flatnonzero(needs_split[self.numbers])
        order = split_indices[
            np.lexsort((keys[split_indices], self.numbers[split_indices]))
        ]
        positions[split_indices], keys[split_indices] = positions[order], keys[order]
        is_bucket_start |= is_run_start(keys)
        is_repeated = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        return _Buckets(positions[is_repeated], np.cumsum(is_bucket_start[is_repeated]))


def find_repeated_windows(
    data: np.ndarray, boundaries: np.ndarray, phases: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions of all ``length``-byte windows that occur more than once.

    Windows never cross segment ``boundaries``. Within a segment, only every eighth suffix is sorted, starting at the
    segment's phase, unless the phase is ``ALL_PHASES``, in which case all are sorted. Identical windows must have the
    same alignment relative to their segments' phases.
    """
    grams = np.ndarray(
        len(data) - GRAM_BYTES + 1, ">u8", np.ascontiguousarray(data), strides=(1,)
    )
    sizes = np.diff(boundaries)
    steps = np.where(phases == ALL_PHASES, 1, GRAM_BYTES)
    phase_offsets = np.maximum(phases, 0)
    suffixes = concat_ranges(
        boundaries[:-1] + phase_offsets,
        (sizes - GRAM_BYTES - phase_offsets) // steps + 1,
        steps,
    )
    remaining_bytes = concat_ranges(sizes, sizes, -1)

    # Regardless of alignment, a window covers at least this many bytes from its first sampled suffix.
    core_length = (length - GRAM_BYTES + 1) // GRAM_BYTES * GRAM_BYTES
    buckets = _Buckets(suffixes, np.zeros_like(suffixes)).refined(
        grams[suffixes].astype(np.uint64)
    )
    depth = GRAM_BYTES
    while depth < core_length:
        pointers = np.zeros(len(data) + 1, np.int32)
        pointers[buckets.positions] = buckets.numbers
        offset = min(depth, core_length - depth)
        depth += offset
        sort_keys = pointers[buckets.positions + offset]
        is_candidate = (sort_keys > 0) & (remaining_bytes[buckets.positions] >= depth)
        buckets = buckets.where(is_candidate).refined(sort_keys[is_candidate])

    is_repeated = np.zeros(len(data), bool)
    for shift in range(GRAM_BYTES):
        windows = _Buckets(buckets.positions - shift, buckets.numbers)
        windows = windows.where(
            (windows.positions >= 0) & (remaining_bytes[windows.positions] >= length)
        )
        for offset in {0, min(core_length, length - GRAM_BYTES), length - GRAM_BYTES}:
            windows = windows.refined(
                grams[windows.positions + offset].astype(np.uint64)
            )
        is_repeated[windows.positions] = True
    return is_repeated
