"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

See Lafferty, McCallum and Pereira (ICML 2001). A line's unary score is linear in its own and its neighbours' features,
and adjacent lines with the same label get a learned agreement bonus. The forward-backward algorithm gives each line's
marginal probability of being good, and document quality is the length-weighted mean of those probabilities.

Only documents are labelled, so line labels are latent and the CRF is trained to match that mean to the document label.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    is_run_start,
)
from liftledger.llm.corpus import balanced_sample, clean_binary_labels, collect_examples
from liftledger.llm.line_features import (
    N_FEATURES,
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from liftledger.llm.training import optimize_adam
from liftledger.sources.scratch import scratch_scope

# Without a cap, the bonus would grow until the label could never change within a document.
_MAX_AGREEMENT_BONUS = 4.0
_WEIGHT_DECAY, _BATCH_DOCUMENTS = 1e-4, 64


@dataclass(frozen=True)
class LineCRF:
    """Line-level CRF with feature ``weights`` and a ``cohesion`` parameter that determines the agreement bonus."""

    weights: np.ndarray
    cohesion: np.ndarray

    def score(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, a ``score`` from 0 to 1, and ``line_scores`` for each document's non-blank lines.

        Null, empty and blank texts score 0. Long texts are not truncated.
        """
        return map_texts(
            docs, self._score, "score double, line_scores array<float>", keep_cols
        )

    def _score(self, texts: pa.Array) -> list:
        features, text_indices, lengths = extract_line_features(texts)
        good_probs, _ = self.marginals(
            add_neighbour_features(features, text_indices) @ self.weights, text_indices
        )
        scores = np.bincount(
            text_indices,
            good_probs * _length_fractions(lengths, text_indices),
            len(texts),
        ).clip(0, 1)
        return [
            scores,
            to_list_array(
                good_probs.astype(np.float32),
                np.bincount(text_indices, minlength=len(texts)),
            ),
        ]

    @property
    def bonus(self) -> float:
        return _MAX_AGREEMENT_BONUS * float(np.tanh(self.cohesion[0]))

    def marginals(
        self, line_scores: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probability of being good, and of having the same label as the previous line, if any."""
        odds = np.exp(line_scores.clip(-50, 50))
        agreement_factor = np.exp(self.bonus)
        is_first = is_run_start(text_indices)
        forward = _compute_forward_odds(odds, agreement_factor, is_first)
        backward = _compute_forward_odds(
            odds[::-1], agreement_factor, is_run_start(text_indices[::-1])
        )[::-1]
        marginal_odds = forward * backward / odds
        agree_weight = agreement_factor * (1 + forward[:-1] * backward[1:])
        return (
            marginal_odds / (1 + marginal_odds),
            (agree_weight / (agree_weight + forward[:-1] + backward[1:]))[
                ~is_first[1:]
            ],
        )

    def gradients(self, lines: LineFeatures, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy between document quality scores and labels.

        Uses central differences of the expected features, perturbing the line scores along the loss gradient
        (Domke, "Learning Graphical Model Parameters with Approximate Marginal Inference", 2013).
        """
        inputs = add_neighbour_features(lines.features, lines.owners)
        fractions = _length_fractions(lines.lengths, lines.owners)
        line_scores = inputs @ self.weights
        quality = np.bincount(
            lines.owners, self.marginals(line_scores, lines.owners)[0] * fractions
        )
        loss_grad = (
            ((quality - labels) / (quality * (1 - quality) + 1e-9))[lines.owners]
            * fractions
            / len(labels)
        )
        epsilon = 1e-2 / (np.abs(loss_grad).max() + 1e-12)
        plus, minus = (
            self.marginals(line_scores + sign * epsilon * loss_grad, lines.owners)
            for sign in (1, -1)
        )
        unary_grad, pairwise_grad = (
            (up - down) / (2 * epsilon) for up, down in zip(plus, minus, strict=True)
        )
        return [
            unary_grad @ inputs,
            pairwise_grad.sum() * _MAX_AGREEMENT_BONUS / np.cosh(self.cohesion) ** 2,
        ]


def train_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_total_lines: int = 500_000,
    steps: int = 400,
    seed: int = 0,
) -> LineCRF:
    """Train a line CRF from document ``labels`` (``doc_id`` and ``label``, where 1 means good).

    Uses a roughly class-balanced sample of at most ``max_examples`` whole documents, or fewer if together they would
    exceed ``max_total_lines``. Null labels and blank texts are ignored. With no training examples, every line
    scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = balanced_sample(clean_binary_labels(labels), max_examples)
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        schema = "features array<float>, lengths array<int>"
        features_df = map_texts(
            examples, _extract_feature_lists, schema, ["doc_id", "label"]
        )
        table = collect_examples(
            features_df, F.size("lengths"), max_examples, max_total_lines
        )

    model = LineCRF(np.zeros(1 + 3 * N_FEATURES), np.zeros(1))
    if not len(table):
        return model
    features, lengths = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "lengths")
    )
    counts = pc.list_value_length(table["lengths"]).to_numpy()
    targets = table["label"].to_numpy()
    features, offsets, rng = (
        features.reshape(-1, N_FEATURES),
        lengths_to_offsets(counts),
        np.random.default_rng(seed),
    )

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(table), size=_BATCH_DOCUMENTS)
        line_indices = concat_ranges(offsets[batch], counts[batch])
        text_indices = np.repeat(np.arange(len(batch)), counts[batch])
        weight_grad, cohesion_grad = model.gradients(
            LineFeatures(features[line_indices], text_indices, lengths[line_indices]),
            targets[batch],
        )
        return [weight_grad + _WEIGHT_DECAY * model.weights, cohesion_grad]

    optimize_adam(
        [model.weights, model.cohesion], compute_batch_gradients, steps, rate=0.1
    )
    return model


def _extract_feature_lists(texts: pa.Array) -> list:
    features, text_indices, lengths = extract_line_features(texts)
    counts = np.bincount(text_indices, minlength=len(texts))
    return [
        to_list_array(features.astype(np.float32).ravel(), counts * N_FEATURES),
        to_list_array(lengths, counts),
    ]


def _length_fractions(lengths: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return lengths / np.bincount(text_indices, lengths)[text_indices]


def _compute_forward_odds(
    odds: np.ndarray, agreement_factor: float, is_first: np.ndarray
) -> np.ndarray:
    """Run the forward pass and return each line's odds of being good, given its text up to and including that line.

    Each transition is a 2x2 matrix. Prefix products use a doubling scan, so n lines take log n array operations.
    The first transition of a text has two equal rows, which resets the state at the text boundary.
    """
    same_label_weight = np.where(is_first, 1.0, agreement_factor)
    transitions = np.array(
        [[same_label_weight, odds], [np.ones(len(odds)), same_label_weight * odds]]
    )
    max_lines = int(np.diff(np.flatnonzero(is_first), append=len(odds)).max(initial=1))
    for shift in (2**level for level in range((max_lines - 1).bit_length())):
        product = np.einsum(
            "ijn,jkn->ikn", transitions[:, :, :-shift], transitions[:, :, shift:]
        )
        transitions[:, :, shift:] = product / product.sum(axis=(0, 1))
    return transitions[0, 1] / transitions[0, 0]
