"""Score toxicity using the likelihood ratio between a toxic and a non-toxic language model.

Both models are built in Spark from the unpruned bigram counts of all labelled documents (``kneser_ney``). The log
ratios of their factors serve as weights, which are summed per text (``word_pairs``). Isotonic regression calibrates the
per-word log-likelihood ratio into a probability. It is fitted on out-of-fold scores, so no example is scored by a model
trained on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import named
from liftledger.llm.corpus import clean_binary_labels, join_by_id
from liftledger.llm.kneser_ney import (
    NUM_FOLDS,
    FULL_MODEL,
    SmoothingParams,
    compute_class_factors,
)
from liftledger.llm.word_pairs import (
    ANY,
    PairBloomFilter,
    build_pair_filter,
    sum_word_weights,
)
from liftledger.llm.workspace import store, workspace

# Ratios are binned for calibration on a scale that is linear within _SMALL_RATIO of zero and logarithmic beyond it.
_SMALL_RATIO, _BAR_WIDTH = 0.01, 0.5
# Weights are quantized to multiples of this so that sums are exact regardless of summation order.
_WEIGHT_UNIT = 2**-24


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, plus a monotonic calibration curve from scaled ratios to probabilities.

    Attributes:
        weights: a scratch table of each informative n-gram's contribution to the log ratio.
        known: a Bloom filter of those n-grams.
        plain_ratio: the baseline log ratio added for every word.
    """

    weights: DataFrame
    known: PairBloomFilter
    plain_ratio: float
    scaled_ratios: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, per-word ``log_ratio`` and toxicity probability ``score`` for each row.

        Null, empty or blank texts score 0, and all other texts with no informative n-grams get the same score. Long
        texts are not truncated. ``keep`` columns may have any name, but ``log_ratio`` and ``score`` are overwritten.
        """
        keep_aliases = {
            f"kept_{index}": name
            for index, name in enumerate(keep)
            if name not in ("log_ratio", "score")
        }
        texts = docs.select(
            *(named(name).alias(alias) for alias, name in keep_aliases.items()), "text"
        )
        weight_sums = sum_word_weights(
            texts.withColumn("model", F.lit(FULL_MODEL)), self.weights, self.known
        )
        output_columns = {
            "log_ratio": _excess_log_ratio() + self.plain_ratio,
            "score": _interpolate(
                _scaled_ratio(), self.scaled_ratios, self.probabilities
            ),
        }
        return weight_sums.select(
            *(F.col(alias).alias(name) for alias, name in keep_aliases.items()),
            *(
                F.when(F.col("n_words") > 0, value).otherwise(0.0).alias(name)
                for name, value in output_columns.items()
            ),
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingParams = SmoothingParams()
) -> ToxicityModel:
    """Train on the full text of every document in ``labels`` (``doc_id`` and ``label``, where 1 means toxic).

    Null labels and blank texts are ignored, and duplicate rows add no evidence for any n-gram. With no training
    examples, texts score 0.5.
    """
    with workspace(docs.sparkSession) as persist_result:
        labelled = join_by_id(
            docs.select("doc_id", "text"), store(clean_binary_labels(labels))
        )
        fold = F.pmod(F.xxhash64("doc_id"), F.lit(NUM_FOLDS)).cast("int")
        examples = store(labelled.select("label", fold.alias("fold"), "text"))

        non_toxic_factor, toxic_factor = (F.col("factors")[label] for label in (0, 1))
        weight = (
            F.rint(F.log(toxic_factor / non_toxic_factor) / _WEIGHT_UNIT) * _WEIGHT_UNIT
        )
        weights = persist_result(
            compute_class_factors(examples, smoothing)
            .withColumn("weight", weight)
            .drop("factors")
        )
        bloom_filter = build_pair_filter(weights)

        out_of_fold = sum_word_weights(
            examples.withColumnRenamed("fold", "model"), weights, bloom_filter
        ).filter("n_words > 0")
        bin_center = F.rint(_scaled_ratio() / _BAR_WIDTH) * _BAR_WIDTH
        histogram = sorted(
            out_of_fold.groupBy(bin_center).agg(F.count("*"), F.sum("label")).collect()
        )
    weights = weights.filter(F.col("model") == FULL_MODEL)
    baseline_ratio = weights.filter(
        (F.col("context") == ANY) & (F.col("word") == ANY)
    ).first()["weight"]
    return ToxicityModel(
        weights, bloom_filter, baseline_ratio, *fit_calibration_curve(histogram)
    )


def fit_calibration_curve(
    histogram: Sequence[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve to sorted (value, document count, toxic count) bins by pooling adjacent violators.

    The curve keeps increasing well beyond the bins, so texts outside their range are still ranked correctly.
    """
    pools = []
    for value, count, n_toxic in histogram or [(0.0, 2, 1)]:
        pool = np.array([value, value, count, n_toxic], float)
        while pools and pools[-1][3] * pool[2] >= pool[3] * pools[-1][2]:
            previous = pools.pop()
            pool = np.array([previous[0], value, *(previous[2:] + pool[2:])])
        pools.append(pool)
    lower_bounds, upper_bounds, counts, n_toxic = np.array(pools).T
    knots = np.concatenate(
        [
            [-30],
            np.column_stack([lower_bounds - 0.01, upper_bounds + 0.01]).ravel(),
            [30],
        ]
    )
    toxic_rates = np.pad(np.repeat(n_toxic / counts, 2), 1, "edge")
    return knots, 0.99 * toxic_rates + 0.01 * (knots + 30) / 60


def _excess_log_ratio() -> Column:
    """Return the per-word log ratio excluding the baseline, so that it is comparable across models."""
    return F.col("total") / F.greatest("n_words", F.lit(1))


def _scaled_ratio() -> Column:
    return F.asinh(_excess_log_ratio() / _SMALL_RATIO)


def _interpolate(value: Column, xs: np.ndarray, ys: np.ndarray) -> Column:
    """Interpolate linearly between the points, clamping to the end values outside their range."""
    points = list(zip(xs.tolist(), ys.tolist(), strict=True))
    curve = F.when(value < points[0][0], points[0][1])
    for (x0, y0), (x1, y1) in pairwise(points):
        curve = curve.when(value < x1, y0 + (value - x0) * ((y1 - y0) / (x1 - x0)))
    return curve.otherwise(points[-1][1])
