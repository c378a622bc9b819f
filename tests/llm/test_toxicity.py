"""Tests that both language models are normalized, match reference implementations and separate the classes.

The insults, and the toxic phrase of two ordinary words, are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from math import log, prod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from liftledger.limits import BLOOM_FILTER_BYTES, BROADCAST_BATCH_ROWS
from liftledger.llm.kneser_ney import (
    NUM_FOLDS,
    FULL_MODEL,
    SmoothingParams,
    compute_class_factors,
)
from liftledger.llm.queries import toxicity_scores
from liftledger.llm.toxicity import fit_calibration_curve, train_toxicity_model
from liftledger.llm.word_pairs import ANY, TEXT_START, hash_words
from tests.llm.samples import (
    LABELS_SCHEMA,
    BLANK_DOC_IDS,
    assert_edge_case_scores,
    make_documents_df,
    generate_text,
    read_sample_column,
    collect_sorted_rows,
)
from tests.support.compare import collect_tuples

START_TOKEN = "<start>"


class ReferenceKneserNeyModels:
    """Textbook interpolated Kneser-Ney models with constant discounts, trained on (label, words) pairs."""

    def __init__(self, examples, smoothing):
        self.smoothing = smoothing
        self.followers = [defaultdict(Counter), defaultdict(Counter)]
        self.forerunners = defaultdict(set)
        for label, words in examples:
            for predecessor, context, word in zip(
                [START_TOKEN, START_TOKEN, *words], [START_TOKEN, *words], words
            ):
                self.followers[label][context][word] += 1
                self.forerunners[label, context, word].add(predecessor)
        bigrams = [
            {
                (context, word)
                for context in class_counts
                for word in class_counts[context]
            }
            for class_counts in self.followers
        ]
        self.continuations = [
            Counter(word for _, word in class_bigrams) for class_bigrams in bigrams
        ]
        self.pooled = Counter(word for _, word in bigrams[0] | bigrams[1])
        self.sizes, self.pooled_size = [
            len(class_bigrams) for class_bigrams in bigrams
        ], self.pooled.total()
        self.spent = [
            sum(self.kept_word(label, word) for word in self.continuations[label])
            for label in (0, 1)
        ]

    def kept_word(self, label, word):
        return max(self.continuations[label][word] - self.smoothing.word_discount, 0)

    def kept_bigram(self, label, context, word):
        return max(
            self.followers[label][context][word] - self.smoothing.bigram_discount, 0
        )

    def shared(self, word):
        discount = self.smoothing.shared_discount
        vocab_size = len(self.pooled)
        return (
            max(self.pooled[word] - discount, 0)
            + discount * vocab_size / (vocab_size + 1)
        ) / self.pooled_size

    def probability(self, label, context, word):
        n_bigrams = self.sizes[label]
        next_word_counts = self.followers[label][context]
        lower_order_prob = (
            self.kept_word(label, word)
            + (n_bigrams - self.spent[label]) * self.shared(word)
        ) / n_bigrams
        backoff_mass = next_word_counts.total() - sum(
            self.kept_bigram(label, context, next_word)
            for next_word in next_word_counts
        )
        return (
            (self.kept_bigram(label, context, word) + backoff_mass * lower_order_prob)
            / next_word_counts.total()
            if next_word_counts
            else lower_order_prob
        )


class AdaptiveDiscountModels(ReferenceKneserNeyModels):
    """Kneser-Ney models whose discounts increase with the other class's count and with duplicated passages."""

    def surplus(self, label, counts):
        expected = (counts[1 - label] + 1) * self.sizes[label] / self.sizes[1 - label]
        return counts[label] - self.smoothing.tolerance * expected

    def kept_word(self, label, word):
        return max(
            self.surplus(
                label, [class_counts[word] for class_counts in self.continuations]
            )
            - self.smoothing.word_discount,
            0,
        )

    def kept_bigram(self, label, context, word):
        surplus = self.surplus(
            label, [class_counts[context][word] for class_counts in self.followers]
        )
        return max(
            min(surplus, len(self.forerunners[label, context, word]))
            - self.smoothing.bigram_discount,
            0,
        )


def tokenize_words(text):
    return [word.lower().strip(".") for word in text.split()]


def without_repeated_trigrams(examples):
    seen = set()
    for label, words in examples:
        trigrams = list(
            zip([START_TOKEN, START_TOKEN, *words], [START_TOKEN, *words], words)
        )
        if len(set(trigrams) - seen) == len(trigrams):
            seen.update(trigrams)
            yield label, words


@pytest.mark.parametrize(
    ("kind", "smoothing", "thinned"),
    [
        (
            ReferenceKneserNeyModels,
            SmoothingParams(0.75, 0.75, 0.75, 0),
            without_repeated_trigrams,
        ),
        (AdaptiveDiscountModels, SmoothingParams(), list),
    ],
)
def test_probabilities_sum_to_one_and_match_reference(spark, kind, smoothing, thinned):
    rng = random.Random(0)
    alphabets = ("abcdefghijklmnop", "efghijklmnopqrst")
    examples = list(
        thinned(
            (i % 3 // 2, rng.choices(alphabets[i % 3 // 2], k=12)) for i in range(900)
        )
    )
    rows = [
        (label, i // 3 % NUM_FOLDS, " ".join(words))
        for i, (label, words) in enumerate(examples)
    ]
    factors_df = compute_class_factors(
        spark.createDataFrame(rows, "label int, fold int, text string").coalesce(2),
        smoothing,
    )
    factors = {tuple(key): values for *key, values in collect_tuples(factors_df)}
    assert len({(context == ANY, word == ANY) for _, context, word in factors}) == 4

    for model_id in (0, FULL_MODEL):
        reference = kind(
            [
                example
                for example, row in zip(examples, rows, strict=True)
                if row[1] != model_id
            ],
            smoothing,
        )
        vocabulary = [*reference.pooled, "unknown"]
        word_ids = dict(
            zip(vocabulary, hash_words(pa.array(vocabulary)).tolist(), strict=True)
        ) | {START_TOKEN: TEXT_START}
        for label, context in product((0, 1), word_ids):
            keys_per_word = (
                product([model_id], [ANY, word_ids[context]], [ANY, word_ids[word]])
                for word in vocabulary
            )
            products = [
                prod(factors.get(key, (1, 1))[label] for key in word_keys)
                for word_keys in keys_per_word
            ]
            probabilities = np.multiply(
                products, [reference.shared(word) for word in vocabulary]
            )
            assert probabilities.sum() == pytest.approx(1)
            assert probabilities == pytest.approx(
                [reference.probability(label, context, word) for word in vocabulary]
            )


@pytest.mark.parametrize("limit", [8, 2**20])
def test_detects_rare_toxic_words_and_phrases_regardless_of_broadcast_limit(
    spark, configure, limit
):
    configure({BLOOM_FILTER_BYTES.key: limit, BROADCAST_BATCH_ROWS.key: limit})
    labels = {doc_id: int(doc_id % 10 == 0) for doc_id in range(200)}
    toxic_suffixes = {
        doc_id: " grumbleworm" if doc_id < 60 else " soggy teapot"
        for doc_id in range(0, 120, 10)
    }
    examples = {
        doc_id: generate_text(doc_id, 100)
        + toxic_suffixes.get(doc_id, " teapot" if doc_id % 2 else " soggy")
        for doc_id in labels
    }
    model = train_toxicity_model(
        make_documents_df(spark, examples),
        spark.createDataFrame(list(labels.items()), LABELS_SCHEMA),
    )
    reference = AdaptiveDiscountModels(
        [(labels[doc_id], tokenize_words(text)) for doc_id, text in examples.items()],
        SmoothingParams(),
    )

    def compute_log_ratio(text):
        bigrams = pairwise([START_TOKEN, *tokenize_words(text)])
        return np.mean(
            [
                log(
                    reference.probability(1, *bigram)
                    / reference.probability(0, *bigram)
                )
                for bigram in bigrams
            ]
        )

    texts = [
        "ka grumbleworm grumbleworm",
        "soggy teapot soggy teapot",
        "unheard of",
        *list(examples.values())[55:65],
    ]
    actual = [
        log_ratio
        for _, log_ratio, _ in collect_sorted_rows(
            model.score(make_documents_df(spark, dict(enumerate(texts))))
        )
    ]
    assert min(actual[:2]) > 0.5
    assert actual == pytest.approx(list(map(compute_log_ratio, texts)), abs=1e-6)


def test_detects_toxicity_at_any_position_without_overfitting_to_duplicates(
    spark, unruly_docs
):
    def add_insults(text):
        return text.replace(". ", ", GRUMBLEWORM! ")

    texts = {
        doc_id: (
            add_insults(generate_text(doc_id, 100))
            if doc_id % 5 == 0
            else generate_text(doc_id, 100)
        )
        for doc_id in range(200)
    } | {200: None}
    texts |= dict.fromkeys(range(1000, 1500, 5), texts[0])
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts] + [(1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(make_documents_df(spark, texts), labels_df)

    unseen_texts = [
        generate_text(0, 100),
        generate_text(300, 200),
        generate_text(301, 200, "south"),
        generate_text(302, 200) + " grumbleworm" * 15,
    ]
    scores = [
        score
        for *_, score in collect_sorted_rows(
            model.score(make_documents_df(spark, dict(enumerate(unseen_texts))))
        )
    ]
    assert max(scores[:3]) < 0.3 and scores[3] > 0.7

    columns = ["doc_id", "text", "n_words", "row", "pairs", "model", "kept_0", "a.b"]
    name_collision_df = unruly_docs.selectExpr(
        "*", *(f"0 AS `{name}`" for name in columns[3:])
    )
    scored_df = model.score(name_collision_df, [*columns, "score"])
    assert scored_df.columns == [*columns, "log_ratio", "score"]
    assert_edge_case_scores(scored_df, BLANK_DOC_IDS)


def test_held_out_recall_is_at_least_90_percent(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    toxic_labels = read_sample_column(data_dir, "labels", "toxic")
    held_out_df = toxicity_scores(spark, str(data_dir)).filter("held_out")
    confusion_matrix = Counter(
        (toxic_labels[doc_id], predicted)
        for doc_id, predicted in collect_tuples(held_out_df, "doc_id", "predicted")
        if doc_id in toxic_labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
    ), confusion_matrix


def test_small_training_set_yields_no_false_positives(spark, small_sample_dir):
    toxic_labels = read_sample_column(small_sample_dir, "labels", "toxic")
    flagged = collect_tuples(
        toxicity_scores(spark, small_sample_dir).filter("held_out AND predicted = 1"),
        "doc_id",
    )
    assert {
        toxic_labels[doc_id] for (doc_id,) in flagged if doc_id in toxic_labels
    } == {1}


def test_calibration_pools_bins_that_violate_monotonicity():
    curve = fit_calibration_curve([(0.0, 10, 0), (1.0, 2, 2), (2.0, 6, 2), (3.0, 5, 5)])
    assert np.interp([0, 1, 2, 3], *curve) == pytest.approx([0, 0.5, 0.5, 1], abs=0.01)
    assert (np.diff(curve) > 0).all()
