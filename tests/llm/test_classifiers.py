"""Test the quality, toxicity and language models for correctness, held-out accuracy and label leakage."""

import zlib
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liftledger.llm.corpus import collect_examples
from liftledger.llm.language_id import ByteNetwork, LanguageModel, train_language_model
from liftledger.llm.line_features import (
    N_FEATURES,
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from liftledger.llm.quality_classifier import LineCRF, train_line_crf
from liftledger.llm.queries import predicted_languages, quality_scores, toxicity_scores
from liftledger.llm.toxicity import train_toxicity_model
from tests.llm.brute_force import average_language_probabilities, line_features
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    BLANK_DOC_IDS,
    assert_edge_case_scores,
    make_documents_df,
    generate_text,
    read_sample_column,
    collect_sorted_rows,
)
from tests.support.compare import collect_tuples


def numerical_gradient(loss_fn, weights, index):
    weights[index] += 1e-5
    loss_plus = loss_fn()
    weights[index] -= 2e-5
    loss_minus = loss_fn()
    weights[index] += 1e-5
    return (loss_plus - loss_minus) / 2e-5


@pytest.mark.parametrize(
    ("query", "table", "column", "fold", "folds", "accuracy"),
    [
        (quality_scores, "labels", "quality", 0, 5, 0.98),
        (toxicity_scores, "labels", "toxic", 1, 3, 0.95),
        (predicted_languages, "documents", "lang", 2, 4, 0.98),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, table, column, fold, folds, accuracy
):
    labels = read_sample_column(sample_dir, table, column)
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    result = query(spark, sample_dir).toArrow().sort_by("doc_id")
    held_out_rows = result.filter(result["held_out"]).to_pylist()
    predicted = {
        row["doc_id"]: row.get("lang_pred", row.get("predicted"))
        for row in held_out_rows
    }
    assert held_out_ids == predicted.keys() & labels.keys()
    assert (
        np.mean([predicted[doc_id] == labels[doc_id] for doc_id in held_out_ids])
        >= accuracy
    )

    for name in ("documents", "labels"):
        original = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        label_override = {column: min(labels.values())} if name == table else {}
        rows = [
            row | label_override if row["doc_id"] in held_out_ids else row
            for row in original.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).toArrow().sort_by("doc_id") == result


def test_crf_marginals_match_exhaustive_enumeration():
    crf = LineCRF(np.zeros(1), np.array([0.4]))
    scores = np.random.default_rng(1).normal(0, 2, 12)
    marginals, _ = crf.marginals(scores, np.repeat([0, 3, 4], [7, 1, 4]))
    for start, end in pairwise([0, 7, 8, 12]):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            labellings @ scores[start:end]
            + crf.bonus * (np.diff(labellings) == 0).sum(axis=1)
        )
        assert marginals[start:end] == pytest.approx(
            weights @ labellings / weights.sum()
        )


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    lines = LineFeatures(
        rng.random((9, N_FEATURES)), np.repeat([0, 1, 2], 3), np.tile([1, 2, 5], 3)
    )
    crf = LineCRF(rng.normal(0, 0.2, 1 + 3 * N_FEATURES), np.array([0.3]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        marginals, _ = crf.marginals(
            add_neighbour_features(lines.features, lines.owners) @ crf.weights,
            lines.owners,
        )
        return -np.log(
            np.abs(1 - labels - marginals.reshape(3, 3) @ [1, 2, 5] / 8)
        ).mean()

    weight_grad, cohesion_grad = crf.gradients(lines, labels)
    assert weight_grad[5] == pytest.approx(
        numerical_gradient(compute_loss, crf.weights, 5), rel=1e-3
    )
    assert cohesion_grad[0] == pytest.approx(
        numerical_gradient(compute_loss, crf.cohesion, 0), rel=1e-3
    )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, unruly_docs):
    def add_noise(text):
        return text.replace(" ", " ### ")

    texts = {
        doc_id: (
            generate_text(doc_id, 60)
            if doc_id % 2
            else add_noise(generate_text(doc_id, 60))
        )
        for doc_id in range(80)
    } | {80: None}
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in texts] + [(1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    crf = train_line_crf(make_documents_df(spark, texts), labels)

    clean = generate_text(100, 100)
    noisy = add_noise(generate_text(101, 100))
    [(score, line_scores)] = collect_tuples(
        crf.score(make_documents_df(spark, {1: f"{clean}\n\n{noisy}"})),
        "score",
        "line_scores",
    )
    assert [round(line_score) for line_score in line_scores[:4] + line_scores[6:]] == [
        1
    ] * 4 + [0] * 4
    assert score == pytest.approx(
        np.average(
            line_scores, weights=[len(line) for line in f"{clean}\n{noisy}".split("\n")]
        )
    )
    assert_edge_case_scores(crf.score(unruly_docs), BLANK_DOC_IDS)
    assert (
        crf.score(unruly_docs.selectExpr("text", "7 AS `a.b`"), ["a.b"]).first()["a.b"]
        == 7
    )


def test_line_features_match_brute_force():
    texts = [
        text or "" for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id < 2**40
    ] + ["Buy NOW, 50% off!\n a a b a a b \nend."]
    lines = extract_line_features(pa.array(texts))
    assert lines.features == pytest.approx(
        np.array([row for text in texts for row in line_features(text)])
    )


def test_quality_training_uses_every_line_of_long_documents(spark):
    # The two classes differ only in their last line, which is long enough to dominate the score.
    prefix = "\n".join(f"w{i}" for i in range(300))
    last_lines = {
        doc_id: generate_text(doc_id, 2000)
        .replace("\n", " ")
        .replace(" ", " " if doc_id % 2 else " # ")
        for doc_id in range(6)
    }
    docs = make_documents_df(
        spark,
        {doc_id: f"{prefix}\n{last_line}" for doc_id, last_line in last_lines.items()},
    )
    crf = train_line_crf(
        docs,
        spark.createDataFrame(
            [(doc_id, doc_id % 2) for doc_id in last_lines], LABELS_SCHEMA
        ),
        steps=60,
    )
    assert [
        round(score)
        for _, score in collect_sorted_rows(crf.score(docs), "doc_id", "score")
    ] == [0, 1] * 3


def test_sampling_enforces_limits_without_truncating_rows(spark):
    df = spark.range(40).selectExpr(
        "id", "repeat('x', if(id = 39, 500, id % 20)) AS text"
    )
    sampled = collect_examples(df, F.length("text"), 30, 100).to_pylist()
    assert all(row["text"] == "x" * (row["id"] % 20) != "" for row in sampled)
    assert 100 - 19 < sum(len(row["text"]) for row in sampled) <= 100
    assert (
        collect_examples(df.repartition(3), F.length("text"), 2, 100).to_pylist()
        == sampled[:2]
    )


def test_language_predictions_match_brute_force(spark):
    rng = np.random.default_rng(4)
    network = replace(
        ByteNetwork.untrained(3, 2, rng),
        output=rng.normal(size=(8, 3)).astype(np.float32),
    )
    texts = {
        size: generate_text(size, 90, "south").encode()[:size].decode(errors="ignore")
        for size in (1, 127, 128, 130, 400)
    }
    probs_by_doc = {
        doc_id: average_language_probabilities(network, text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, "abc"[probs.argmax()], pytest.approx(probs.max(), abs=1e-5))
        for doc_id, probs in probs_by_doc.items()
    ]
    assert (
        collect_sorted_rows(
            LanguageModel(tuple("abc"), network).predict(
                make_documents_df(spark, texts)
            )
        )
        == expected
    )

    uniform_model = LanguageModel(
        tuple("abc"), replace(network, output=0 * network.output)
    )
    assert collect_tuples(
        uniform_model.predict(make_documents_df(spark, {1: "tie"}))
    ) == [(1, "a", pytest.approx(1 / 3))]


def test_byte_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    untrained = ByteNetwork.untrained(3, 2, rng)
    network = ByteNetwork(
        *(weights.astype(float) for weights in untrained.weights), untrained.taps
    )
    windows = rng.permutation(200).reshape(10, 20)
    classes = rng.integers(3, size=10)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(10), classes]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, classes), strict=True
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[max_index] == pytest.approx(
            numerical_gradient(compute_loss, weights, max_index), rel=1e-3
        )


def test_predicts_dominant_language_despite_class_imbalance(spark, unruly_docs):
    def get_language(doc_id):
        return "south" if doc_id < 10 else "north" if doc_id < 600 else None

    texts = {
        doc_id: generate_text(doc_id, 40, get_language(doc_id) or "south")
        for doc_id in range(620)
    } | {-1: None}
    model = train_language_model(
        make_documents_df(spark, texts, get_language), max_examples=60, steps=100
    )
    eval_texts = {
        1: generate_text(1, 300, "north") + generate_text(2, 900, "south"),
        2: generate_text(3, 8, "north"),
        3: "12 + 3 = 15 💪",
    }
    predicted = collect_sorted_rows(model.predict(make_documents_df(spark, eval_texts)))
    assert [row[1] for row in predicted] == ["south", "north", "und"]
    assert predicted[0][2] == pytest.approx(0.75, abs=0.05)
    assert_edge_case_scores(model.predict(unruly_docs), (*BLANK_DOC_IDS, 11))


def test_models_handle_empty_training_data(spark, no_docs):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    docs = make_documents_df(spark, {1: "some words"})
    assert collect_tuples(train_language_model(no_docs).predict(docs)) == [
        (1, "und", 0)
    ]
    for model in (
        train_line_crf(no_docs, empty_labels),
        train_toxicity_model(no_docs, empty_labels),
    ):
        assert collect_tuples(model.score(docs), "score") == [(pytest.approx(0.5),)]
        assert model.score(no_docs).isEmpty()
