"""Find word pairs at edit distance 1. Each tile compares two blocks of words pairwise, as matrices of code points.

Two distinct words are one edit apart if and only if their common prefix and suffix lengths sum to at least the longer
word's length minus one. Tiles are padded and stacked by shape, so many small tiles take one vectorized comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftledger.llm.batches import lengths_to_offsets, concat_ranges

_MAX_CELLS_PER_BATCH = 2**21


class _EncodedPieces(NamedTuple):
    """Code point matrices in ``forward`` and ``backward`` order, with one column per piece and a final padding column."""

    forward: np.ndarray
    backward: np.ndarray
    lengths: np.ndarray


def near_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``rank``, the match count ``n_near`` and the lowest matching rank ``nearest`` for tile members with a match.

    A tile has ``members`` (``side``, ``rank`` and ``piece``) sorted by side. A ``diagonal`` tile compares its one side
    with itself. Pieces have ``width`` or ``width + 1`` code points, and ``is_last`` is set if they end their words.
    """
    for tiles in filter(len, batches):
        ranks = tiles["members"].flatten().field("rank").to_numpy()
        n_near = np.zeros(len(ranks), np.int64)
        nearest = np.full(len(ranks), np.iinfo(np.int64).max)
        for pair in _find_near_pairs(tiles):
            for word_idx, neighbour_idx in (pair, pair[::-1]):
                np.add.at(n_near, word_idx, 1)
                np.minimum.at(nearest, word_idx, ranks[neighbour_idx])
        yield pa.record_batch(
            [ranks, n_near, nearest], ["rank", "n_near", "nearest"]
        ).filter(n_near > 0)


def _find_near_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    widths, is_last, is_diagonal = (
        np.asarray(tiles[name]) for name in ("width", "is_last", "diagonal")
    )
    members = tiles["members"].flatten()
    offsets = lengths_to_offsets(pc.list_value_length(tiles["members"]).to_numpy())
    pieces = _encode_pieces(members.field("piece"), widths.max() + 1)
    left_ends = offsets[1:] - np.add.reduceat(
        members.field("side").to_numpy(), offsets[:-1]
    )
    side_ranges = [
        (offsets[:-1], left_ends),
        (np.where(is_diagonal, offsets[:-1], left_ends), offsets[1:]),
    ]

    padded_sizes = [
        np.ceil(np.sqrt(2) ** np.ceil(2 * np.log2((end - start).clip(1)))).astype(int)
        for start, end in side_ranges
    ]
    shapes, tile_shape_ids = np.unique(
        np.column_stack([widths, *padded_sizes]), axis=0, return_inverse=True
    )
    for shape_id, (width, *heights) in enumerate(shapes):
        tile_indices = np.flatnonzero(tile_shape_ids == shape_id)
        batch_size = max(
            1, _MAX_CELLS_PER_BATCH // ((width + 1) * heights[0] * heights[1])
        )
        for batch in np.split(
            tile_indices, range(batch_size, len(tile_indices), batch_size)
        ):
            left, right = (
                _padded_member_indices(start[batch], end[batch], n)
                for (start, end), n in zip(side_ranges, heights, strict=True)
            )
            tile, row, column = _find_single_edits(
                pieces, left, right, int(width), is_last[batch]
            )
            left_idx = left[tile, row]
            right_idx = right[tile, column]
            # Drop padding, as well as self-matches and mirrored duplicate pairs in diagonal tiles.
            is_valid = (left_idx >= 0) & (left_idx < right_idx)
            yield left_idx[is_valid], right_idx[is_valid]


def _encode_pieces(texts: pa.Array, max_length: int) -> _EncodedPieces:
    lengths = pc.utf8_length(texts).to_numpy()
    # Add one to reserve zero for padding.
    code_points = (
        np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32) + 1
    )
    forward, backward = np.zeros(
        (2, max_length, len(texts) + 1), np.min_scalar_type(code_points.max(initial=0))
    )
    positions = concat_ranges(0, lengths)
    piece_idx = np.repeat(np.arange(len(texts)), lengths)
    forward[positions, piece_idx] = backward[
        lengths[piece_idx] - 1 - positions, piece_idx
    ] = code_points
    return _EncodedPieces(
        forward, backward, np.append(lengths, max_length).astype(np.uint8)
    )


def _padded_member_indices(
    starts: np.ndarray, ends: np.ndarray, height: int
) -> np.ndarray:
    """Return the member indices for one side of each tile, padded to ``height`` with -1."""
    indices = starts[:, None] + np.arange(height)
    return np.where(indices < ends[:, None], indices, -1)


def _find_single_edits(
    pieces: _EncodedPieces,
    left: np.ndarray,
    right: np.ndarray,
    width: int,
    is_last: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return matching cells whose shorter piece has ``width`` code points and whose words first differ in the pieces."""
    prefix_len, suffix_len = (
        _common_prefix_length(code_points[:width], left, right)
        for code_points in (pieces.forward, pieces.backward)
    )
    left_lengths = pieces.lengths[left][:, :, None]
    right_lengths = pieces.lengths[right][:, None, :]
    is_near = prefix_len + suffix_len + 1 >= np.maximum(left_lengths, right_lengths)
    belongs_to_tile = (np.minimum(left_lengths, right_lengths) == width) & (
        (prefix_len < width) | is_last[:, None, None]
    )
    return np.nonzero(is_near & belongs_to_tile)


def _common_prefix_length(
    code_points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    prefix_matches = np.ones((*left.shape, right.shape[1]), bool)
    length = np.zeros(prefix_matches.shape, np.uint8)
    for chars in code_points:
        prefix_matches &= chars[left][:, :, None] == chars[right][:, None, :]
        length += prefix_matches.view(np.uint8)
    return length
