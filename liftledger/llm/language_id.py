"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths over a fixed-length window, max-pooled, and classified by
a softmax layer (following Kim, "Convolutional Neural Networks for Sentence Classification", 2014). Windows cover the
whole text, and their probabilities are averaged, weighted by length.
"""

import pickle
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    map_texts,
    concat_ranges,
)
from liftledger.llm.corpus import balanced_sample, sample_examples
from liftledger.llm.training import optimize_adam, softmax
from liftledger.sources.scratch import scratch_scope

UNDETERMINED = "und"

_WINDOW = 128
_WIDTHS = (1, 2, 3, 4)
_EMBEDDING = 8
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_BATCH_WINDOWS = 64
_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. Filters are zero-padded to the maximum width, and the ``taps`` mask is 1 at trainable entries."""

    embeddings: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    taps: np.ndarray

    @staticmethod
    def untrained(
        n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        taps = np.repeat(np.arange(max(_WIDTHS)), _EMBEDDING)[:, None] < np.repeat(
            _WIDTHS, filters_per_width
        )
        filters = rng.normal(size=taps.shape) * taps / np.sqrt(taps.sum(axis=0))
        output = rng.normal(0, 0.01, (taps.shape[1], n_classes))
        arrays = (
            rng.normal(0, 0.3, (256, _EMBEDDING)),
            filters,
            output,
            np.zeros(n_classes),
            taps,
        )
        return ByteNetwork(*(array.astype(np.float32) for array in arrays))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), self.filters.shape[1]), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._convolve(windows[batch])[-1].max(axis=0)
        return softmax(pooled @ self.output + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        ngrams, inputs, activations = self._convolve(windows)
        pooled = activations.max(axis=0)
        rows = np.arange(len(windows))
        max_indices = activations.argmax(axis=0), rows[:, None]
        grad_logits = softmax(pooled @ self.output + self.bias)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        grad_embeddings = np.column_stack(
            [
                np.bincount(ngrams[max_indices].ravel(), column, 256)
                for column in grad_inputs.T
            ]
        )
        grad_filters = (
            np.einsum("wf,wfi->if", grad_pooled, inputs[max_indices]) * self.taps
        )
        return [
            grad_embeddings,
            grad_filters,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their concatenated embeddings and the activations, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, max(_WIDTHS), axis=0)
        inputs = self.embeddings.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (*ngrams.shape[:2], -1)
        return ngrams, inputs.reshape(shape), (inputs @ self.filters).reshape(shape)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, the most likely language ``lang_pred`` and its probability ``score`` per row.

        A text that is null or has no letters gets 'und' with score 0, as does every text if the model is untrained.
        Ties are broken alphabetically. Long texts are not truncated.
        """
        return map_texts(docs, self._predict, "lang_pred string, score double", keep)

    def _predict(self, texts: pa.Array) -> list:
        if self.network is None:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        windows, text_indices, window_lengths = _build_windows(*flatten_bytes(texts))
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            text_indices,
            self.network.probabilities(windows) * window_lengths[:, None],
        )
        has_letter = np.array(
            [_LETTER_PATTERN.search(text) is not None for text in texts.to_pylist()]
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return [
            predictions,
            np.divide(
                scores.max(axis=1),
                scores.sum(axis=1),
                out=np.zeros(len(texts)),
                where=has_letter,
            ),
        ]


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    max_total_bytes: int = 32 * 1024**2,
    filters_per_width: int = 12,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for ``lang`` on a sample of whole documents, roughly balanced across languages.

    The sample is capped at ``max_examples`` documents and ``max_total_bytes`` in total. Each step samples new windows
    at random positions in the texts. Rows with a null id or language, or without text, are ignored. Training runs in
    a Spark task, so only the weights are collected to the driver, never the texts.
    """

    def fit(sample: pa.Table) -> pa.Table:
        languages, network = _fit_network(
            sample.sort_by("draw"), filters_per_width, steps, seed
        )
        pa.default_memory_pool().release_unused()
        return pa.table({"model": [pickle.dumps((languages, astuple(network)))]})

    labelled = docs.select(
        "doc_id",
        F.col("lang").alias("label"),
        F.col("text").cast("binary").alias("data"),
    )
    with scratch_scope(docs.sparkSession):
        sampled_ids = balanced_sample(
            labelled.select("doc_id", "label").dropna(), max_examples
        )
        examples = labelled.join(
            F.broadcast(sampled_ids), ["doc_id", "label"], "left_semi"
        )
        training_sample = sample_examples(
            examples, F.length("data"), max_examples, max_total_bytes
        )
        model_rows = (
            training_sample.groupBy().applyInArrow(fit, "model binary").collect()
        )
    if not model_rows:
        return LanguageModel((), None)
    languages, arrays = pickle.loads(model_rows[0]["model"])
    return LanguageModel(languages, ByteNetwork(*arrays))


def _fit_network(
    table: pa.Table, filters_per_width: int, steps: int, seed: int
) -> tuple[tuple[str, ...], ByteNetwork]:
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(table["data"].combine_chunks())
    lengths = np.diff(offsets)
    span = _WINDOW + max(_WIDTHS) - 1
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(len(languages), filters_per_width, rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(table), size=_BATCH_WINDOWS)
        starts = offsets[batch] + rng.integers((lengths[batch] - span).clip(0) + 1)
        windows = data.take(starts[:, None] + np.arange(span), mode="clip")
        # Truncate a third of the windows to simulate short texts and the ends of long ones.
        unpadded_lengths = np.minimum(
            rng.integers(8, 3 * span, size=_BATCH_WINDOWS), lengths[batch]
        )
        return network.gradients(
            np.where(
                np.arange(span) < unpadded_lengths[:, None], windows, _PADDING_BYTE
            ),
            labels[batch],
        )

    optimize_adam(network.weights, compute_batch_gradients, steps, rate=0.02)
    return tuple(languages), network


def _build_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows that overlap by the maximum filter width minus one.

    Returns the windows, each one's text index, and each one's length excluding padding and overlap.
    """
    lengths = np.diff(offsets)
    overlap = max(_WIDTHS) - 1
    n_windows = -(-lengths // _WINDOW)
    padded_offsets = lengths_to_offsets(n_windows * _WINDOW + overlap)
    padded = np.full(padded_offsets[-1] + _WINDOW, _PADDING_BYTE, np.uint8)
    for padded_start, (start, end) in zip(
        padded_offsets[:-1], pairwise(offsets), strict=True
    ):
        padded[padded_start : padded_start + end - start] = data[start:end]
    windows = sliding_window_view(padded, _WINDOW + overlap)[
        concat_ranges(padded_offsets[:-1], n_windows, _WINDOW)
    ]
    return (
        windows,
        np.repeat(np.arange(len(lengths)), n_windows),
        np.minimum(concat_ranges(lengths, n_windows, -_WINDOW), _WINDOW),
    )
