"""One-bit quantization of rotated vectors, with guaranteed error bounds on their inner products.

After a random rotation, the signs of a vector's components form a code that approximates its direction; see Gao and
Long, "RaBitQ" (SIGMOD 2024). The stored alignment is the scale factor that minimizes reconstruction error. The residual
can be quantized again in another layer. The inner product of two codes reduces to a popcount, and by the
Cauchy-Schwarz inequality the norms of the final residuals bound the error. The bound holds for any rotation.
"""

from typing import NamedTuple

import numpy as np

# Tolerance relative to the product of two norms, well above the float32 rounding error of an estimate.
_ROUNDING_TOLERANCE = 1e-4


class BitCodes(NamedTuple):
    """Per-vector layers of packed sign ``bits``, their scale factors (``alignments``), and the ``residual`` norm."""

    bits: np.ndarray
    alignments: np.ndarray
    residual: np.ndarray


def random_rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """Return a random matrix that preserves inner products and pads the dimension to a multiple of 64."""
    padded_dims = 64 * max(1, -(-dimensions // 64))
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dims, padded_dims))
    ).Q[:dimensions]


def encode(rotated: np.ndarray, layers: int, halving: bool = False) -> BitCodes:
    """Quantize each vector into ``layers`` one-bit codes, each encoding the residual of the previous layer.

    With ``halving``, a layer's scale is half the largest absolute residual component, which is better for many layers.
    """
    residual = rotated.copy()
    bits = []
    alignments = []
    for _ in range(layers):
        scale = (
            np.abs(residual).max(axis=1) / 2
            if halving
            else np.abs(residual).mean(axis=1)
        )
        scale = scale.astype(np.float32)
        is_positive = residual > 0
        residual -= np.where(is_positive, scale[:, None], -scale[:, None])
        bits.append(np.packbits(is_positive, axis=1).view(np.uint64))
        alignments.append(scale)
    return BitCodes(
        np.stack(bits, axis=1),
        np.stack(alignments, axis=1),
        np.linalg.norm(residual, axis=1),
    )


def estimate_inner_products(queries: BitCodes, rows: BitCodes) -> np.ndarray:
    """Return the inner products of the quantized vectors as a (query, row) matrix."""
    n_words = rows.bits.shape[2]
    row_bits = np.ascontiguousarray(rows.bits.transpose(1, 2, 0))
    row_scales = np.ascontiguousarray(rows.alignments.T)
    products = np.outer(
        64 * n_words * queries.alignments.sum(axis=1), row_scales.sum(axis=0)
    )
    for words, scales in zip(row_bits, row_scales, strict=True):
        hamming_distances = np.zeros(
            (*queries.alignments.shape, len(scales)), np.float32
        )
        for word_idx, word in enumerate(words):
            hamming_distances += np.bitwise_count(
                queries.bits[:, :, word_idx, None] ^ word
            )
        products -= (
            2 * scales * np.einsum("ql,qlr->qr", queries.alignments, hamming_distances)
        )
    return products


def compute_error_bounds(
    queries: BitCodes, query_norms: np.ndarray, rows: BitCodes, row_norms: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the absolute error of each estimated inner product.

    With q = q' + s and x = x' + r, the error of the estimate <q', x'> is <q, r> + <s, x'>.
    """
    row_error = np.outer(query_norms, rows.residual + _ROUNDING_TOLERANCE * row_norms)
    return row_error + np.outer(queries.residual, row_norms + rows.residual)
