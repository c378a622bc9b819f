"""Plan sequence packing from the histogram of piece lengths alone.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). All patterns of up to three lengths
that fill a sequence exactly are enumerated, and non-negative least squares finds the repeat counts that best match the
histogram. The counts are rounded, and the remaining pieces are packed by best-fit decreasing. The cost depends on the
capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Convergence threshold: stop when no pattern would fill at least this many additional sequences.
_NEGLIGIBLE_GAIN = 1.0


class PackingPattern(NamedTuple):
    """The piece ``lengths`` in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that hold exactly ``histogram[n]`` pieces of each length n. The last index is the capacity."""
    capacity = len(histogram) - 1
    candidates = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(candidates, histogram)
    remaining, plan = histogram.copy(), []
    for index in sorted(
        np.flatnonzero(repeats >= 0.5), key=lambda index: -repeats[index]
    ):
        lengths = tuple(int(length) for length in candidates[index] if length)
        n_sequences = min(
            round(repeats[index]),
            *(remaining[length] // count for length, count in Counter(lengths).items()),
        )
        if n_sequences:
            np.subtract.at(remaining, list(lengths), n_sequences)
            plan.append(PackingPattern(lengths, int(n_sequences)))
    return plan + best_fit_decreasing(remaining, capacity)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity. Zero means no piece."""
    capacity = len(histogram) - 1
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack([capacity - shortest - middle, middle, shortest])
    patterns = patterns[patterns[:, 0] >= middle]
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts by non-negative least squares, using the Lawson-Hanson active-set method.

    Residuals are measured in tokens rather than pieces, since short leftover pieces are easy to pack.
    """
    active_set = _ActiveSet(patterns, histogram)
    weights = np.zeros(0)
    columns = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(histogram) if len(patterns) else 0):
        gains = active_set.misfit(weights)[columns].sum(axis=0)
        if gains.max() < _NEGLIGIBLE_GAIN or not active_set.add(int(gains.argmax())):
            break
        weights = np.append(weights, 0.0)
        while ((optimum := active_set.optimum()) < 0).any():
            # Move towards the unconstrained optimum until a weight reaches zero, and drop that pattern.
            step_sizes = np.divide(
                weights, weights - optimum, out=np.ones(len(weights)), where=optimum < 0
            )
            weights = np.delete(
                weights + step_sizes.min() * (optimum - weights), step_sizes.argmin()
            )
            active_set.drop(int(step_sizes.argmin()))
        weights = optimum
    repeats = np.zeros(len(patterns))
    repeats[active_set.members] = weights
    return repeats


class _ActiveSet:
    """A set of linearly independent patterns with an incrementally updated inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray):
        self._patterns = patterns
        self._importance = np.linspace(0, 1, len(histogram)) ** 2
        self._target = histogram * self._importance
        self.members: list[int] = []
        self._inverse = np.zeros((0, 0))

    def add(self, index: int) -> bool:
        """Add a pattern unless it is a linear combination of the members. Return whether it was added."""
        length_counts = self._uses([index], np.ones(1))
        inner_products = (length_counts * self._importance)[
            self._patterns[self.members]
        ].sum(axis=1)
        nonzero_indices = np.flatnonzero(inner_products)
        direction = inner_products[nonzero_indices] @ self._inverse[nonzero_indices]
        schur_complement = (
            length_counts**2 @ self._importance - inner_products @ direction
        )
        if schur_complement < 1e-9:
            return False
        direction = np.append(direction, -1.0)
        updated_inverse = np.outer(direction, direction / schur_complement)
        updated_inverse[:-1, :-1] += self._inverse
        self._inverse = updated_inverse
        self.members.append(index)
        return True

    def drop(self, place: int) -> None:
        row = self._inverse[place]
        self._inverse -= np.outer(row, row / row[place])
        self._inverse = np.delete(
            np.delete(self._inverse, place, axis=0), place, axis=1
        )
        del self.members[place]

    def optimum(self) -> np.ndarray:
        return self._inverse @ self._target[self._patterns[self.members]].sum(axis=1)

    def misfit(self, weights: np.ndarray) -> np.ndarray:
        return self._target - self._uses(self.members, weights) * self._importance

    def _uses(self, indices: list[int], weights: np.ndarray) -> np.ndarray:
        """Return the number of pieces of each length that the weighted patterns use."""
        return np.bincount(
            self._patterns[indices].ravel(), np.repeat(weights, 3), len(self._target)
        )


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that fits it. Identical sequences are filled in bulk."""
    sequences = [(capacity, (), int(histogram.sum()))]
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            free_space, lengths, count = sequences.pop(
                bisect_left(sequences, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(sequences, (free_space, lengths, count - n_filled))
            remaining -= per_sequence * n_filled
    return [
        PackingPattern(lengths, count) for _, lengths, count in sequences if lengths
    ]
