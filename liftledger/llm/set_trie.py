"""Set similarity search that matches a batch of probe sets against a prefix tree (trie) of ordered sets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class OrderedSets(NamedTuple):
    """Sets encoded as sorted ``paths`` of small integers. ``sizes`` also includes elements unique to each set."""

    paths: Sequence[np.ndarray]
    sizes: np.ndarray

    def take(self, indices: Sequence[int]) -> "OrderedSets":
        return OrderedSets(
            [self.paths[index] for index in indices], self.sizes[indices]
        )


def is_similar(overlap, total_size, threshold_pct: int):
    """Check whether Jaccard similarity reaches ``threshold_pct``, given two sets' overlap and summed sizes."""
    return overlap * (100 + threshold_pct) >= total_size * threshold_pct


def find_similar_sets(
    indexed_sets: OrderedSets,
    probes: OrderedSets,
    first_match_mask: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield positions in ``indexed_sets``, each with the indices of the probes similar to that set.

    A pair is only reported if ``first_match_mask`` is true for its first common element.

    With the sets sorted lexicographically, each subtree is a contiguous range and its incoming edge comes from their
    common prefix. A probe's overlap with an edge is computed once for the whole subtree. The probe is pruned when even
    a full match of the subtree's longest remaining suffix could not make it similar to the subtree's smallest set.
    """
    order = sorted(
        range(len(indexed_sets.paths)),
        key=lambda index: indexed_sets.paths[index].astype(">u4").tobytes(),
    )
    paths, sizes = indexed_sets.take(order)
    lengths = np.array([len(path) for path in paths])
    lcp_lengths = np.array(
        [_common_prefix_length(*neighbours) for neighbours in pairwise(paths)], int
    )
    probe_index = _ProbeIndex(probes.paths, len(first_match_mask))

    stack = [
        (
            0,
            len(paths),
            0,
            np.arange(len(probes.paths)),
            np.zeros(len(probes.paths), int),
        )
    ]
    while stack:
        low, high, parent_depth, candidates, overlap = stack.pop()
        depth = lcp_lengths[low : high - 1].min(initial=lengths[low])
        if depth > parent_depth:
            edge = paths[low][parent_depth:depth]
            hits = probe_index.holders(edge)
            edge_overlap = hits.sum(axis=0, dtype=np.int32)[candidates]
            remaining = np.minimum(
                probe_index.elements_after(edge[-1], candidates),
                lengths[low:high].max() - depth,
            )
            is_viable = is_similar(
                overlap + edge_overlap + remaining,
                probes.sizes[candidates] + sizes[low:high].min(),
                threshold_pct,
            )
            is_first_match = is_viable & (overlap == 0) & (edge_overlap > 0)
            is_viable[is_first_match] = first_match_mask[
                edge[hits[:, candidates[is_first_match]].argmax(axis=0)]
            ]
            candidates = candidates[is_viable]
            overlap = (overlap + edge_overlap)[is_viable]
        if not len(candidates):
            continue
        if high - low == 1:
            yield order[low], candidates
        else:
            child_bounds = [
                low,
                *(low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == depth)),
                high,
            ]
            for start, end in pairwise(child_bounds):
                if lengths[start] > depth:
                    stack.append((start, end, depth, candidates, overlap))
                else:
                    yield order[start], candidates[
                        is_similar(
                            overlap,
                            probes.sizes[candidates] + sizes[start],
                            threshold_pct,
                        )
                    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


class _ProbeIndex:
    """Inverted index of which probes contain an element, and how many elements follow it in each probe."""

    def __init__(self, paths: Sequence[np.ndarray], alphabet_size: int):
        lengths = [len(path) for path in paths]
        elements = np.concatenate(paths)
        probe_ids = np.repeat(np.arange(len(paths)), lengths)
        self._bits = np.zeros((alphabet_size, (len(paths) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (elements, probe_ids // 8),
            (128 >> probe_ids % 8).astype(np.uint8),
        )
        self._stride = alphabet_size
        self._keys = probe_ids * alphabet_size + elements
        self._ends = np.cumsum(lengths)

    def holders(self, elements: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[elements], axis=1)

    def elements_after(self, element: int, probe_ids: np.ndarray) -> np.ndarray:
        return self._ends[probe_ids] - np.searchsorted(
            self._keys, probe_ids * self._stride + element, "right"
        )
