"""Tests for exact text statistics and robust per-group outlier detection."""

import numpy as np
import pytest

from liftledger.llm.quality_rules import apply_quality_rules, compute_text_statistics
from liftledger.llm.queries import quality_rule_verdicts
from liftledger.llm.reference_sql import TEXT_STATISTICS
from liftledger.llm.robust_covariance import consistency_factor, fit_groups
from tests.llm.brute_force import find_min_determinant_subset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_one_result_per_row,
    make_documents_df,
    generate_text,
    read_sample_column,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.support.compare import collect_tuples


def test_statistics_match_hand_computed_values(spark):
    texts = {1: "a b c #é\n \na b c #é\n \nx a b", 2: "c x x x x"}
    counts = collect_sorted_rows(
        compute_text_statistics(make_documents_df(spark, texts))
    )
    assert counts == [(1, 11, 13, 2, 1, 8, True), (2, 5, 5, 0, 0, 4, True)]


def test_sample_corpus_matches_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = quality_rule_verdicts(spark, sample_dir)
    texts = read_sample_column(sample_dir, "documents", "text")
    assert collect_sorted_rows(verdicts_df.drop("kept")) == run_duckdb_query(
        TEXT_STATISTICS, texts
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    quality_labels = read_sample_column(sample_dir, "labels", "quality")
    base_passed_df = verdicts_df.filter("NOT base_failed")
    assert (
        np.mean(
            [
                quality_labels[doc_id] == is_kept
                for doc_id, is_kept in collect_tuples(base_passed_df, "doc_id", "kept")
                if doc_id in quality_labels
            ]
        )
        > 0.98
    )


def test_fit_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = [[1, 0.9], [0.9, 1]]
    # These are multivariate outliers: no single coordinate is extreme.
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 2000),
            rng.normal([2, -2], 0.1, (500, 2)),
        ]
    )
    rows = [
        (group, (point + shift).tolist())
        for group, shift in (("a", 0), ("b", 50))
        for point in points
    ]
    fits_df = fit_groups(
        spark.createDataFrame(rows, "group string, point array<double>"), [0.01, 0.01]
    )
    for (_, center, whitening), shift in zip(
        collect_sorted_rows(fits_df, "group", "center", "whitening"),
        (0, 50),
        strict=True,
    ):
        fitted_cov = np.linalg.inv(
            np.reshape(whitening, (2, 2)).T @ np.reshape(whitening, (2, 2))
        )
        assert center == pytest.approx([shift, shift], abs=0.1)
        assert fitted_cov[0, 1] / np.sqrt(
            fitted_cov[0, 0] * fitted_cov[1, 1]
        ) == pytest.approx(0.9, abs=0.03)


def test_small_group_fits_match_exhaustive_subset_search(spark):
    def generate_points(seed):
        rng = np.random.default_rng(seed)
        return np.vstack(
            [
                rng.normal(size=(12, 2)) @ [[1, 2], [0, 1]],
                rng.normal([6, -6], 2, (4, 2)),
            ]
        )

    rows = [
        (seed, point.tolist()) for seed in range(5) for point in generate_points(seed)
    ]
    fits_df = fit_groups(
        spark.createDataFrame(rows, "group int, point array<double>"), [0.01, 0.01]
    )
    for seed, center, whitening in collect_sorted_rows(
        fits_df, "group", "center", "whitening"
    ):
        best_subset = find_min_determinant_subset(generate_points(seed), 12)
        cov_factor = np.linalg.inv(np.reshape(whitening, (2, 2)))
        assert center == pytest.approx(best_subset.mean(axis=0))
        assert cov_factor @ cov_factor.T == pytest.approx(
            np.cov(best_subset.T, bias=True) * consistency_factor(2, 0.75)
        )


def test_consistency_factor_restores_variance_of_normal_data():
    mean_squares = np.sort(
        np.square(np.random.default_rng(0).normal(size=(100_000, 5))).mean(axis=1)
    )
    assert mean_squares[:75_000].mean() * consistency_factor(5, 0.75) == pytest.approx(
        1, abs=0.02
    )


def test_shrinkage_toward_parent_decreases_smoothly_with_group_size(spark):
    rng = np.random.default_rng(2)
    sizes = [1, 10, 16, 20, 25, 49, 50, 400]
    rows = [(0, None, [value]) for value in rng.normal(size=1000).tolist()]
    rows += [(size, 0, [10.0]) for size in sizes for _ in range(size)]
    fits_df = fit_groups(
        spark.createDataFrame(rows, "group int, parent int, point array<double>"),
        [0.01],
    )
    centers = {
        group: center
        for group, (center,) in collect_sorted_rows(fits_df, "group", "center")
    }
    assert sorted(sizes, key=centers.get) == sizes and centers[50] - centers[49] < 0.05
    assert [centers[1], centers[20], centers[400]] == pytest.approx([0, 5, 10], abs=0.2)


def test_outliers_are_detected_per_source(spark):
    def get_source(doc_id):
        return "markup" if doc_id < 60 else "tiny" if doc_id < 63 else None

    markup_ids = {*range(61), 100, 101}
    texts = {
        doc_id: generate_text(doc_id, 80 + doc_id).replace(
            " ", " <b>" if doc_id in markup_ids else " "
        )
        for doc_id in range(400)
    }
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, texts, source=get_source)
    )
    assert collect_sorted_rows(verdicts_df.filter("NOT kept"), "doc_id") == [
        (60,),
        (100,),
        (101,),
    ]


def test_small_source_falls_back_to_language_then_corpus(spark):
    def get_lang(doc_id):
        return "tagged" if doc_id < 63 else "rare" if doc_id < 65 else "north"

    def get_source(doc_id):
        return "large" if doc_id < 60 else "tiny" if doc_id < 62 else None

    markup_ids = {*range(61), 62, 63}
    texts = {
        doc_id: generate_text(doc_id, 80 + doc_id).replace(
            " ", " <b>" if doc_id in markup_ids else " "
        )
        for doc_id in range(400)
    }
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, texts, get_lang, get_source)
    )
    assert collect_sorted_rows(verdicts_df.filter("NOT kept"), "doc_id") == [
        (61,),
        (63,),
    ]


def test_duplicates_and_text_length_do_not_cause_outliers(spark):
    texts = {
        doc_id: generate_text(doc_id, 80 + 5 * doc_id) for doc_id in range(200)
    } | dict.fromkeys(range(200, 900), generate_text(1, 51))
    assert (
        apply_quality_rules(
            make_documents_df(spark, texts | {-1: generate_text(2, 8000)})
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_identical_texts_are_all_kept(spark):
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, dict.fromkeys(range(70), generate_text(1, 80)))
    )
    assert collect_tuples(verdicts_df, "kept") == [(True,)] * 70


def test_edge_case_rows(unruly_docs):
    verdicts_df = apply_quality_rules(unruly_docs)
    assert_one_result_per_row(
        verdicts_df.drop("kept", "distance"),
        run_duckdb_query(TEXT_STATISTICS, EDGE_CASE_TEXTS),
    )
    assert verdicts_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_empty_input(no_docs):
    assert apply_quality_rules(no_docs).isEmpty()
