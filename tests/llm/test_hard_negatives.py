"""Test that mined triples match brute force and that the intervals used for pruning contain the exact scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.llm.bit_codes import (
    encode,
    estimate_inner_products,
    compute_error_bounds,
    random_rotation,
)
from liftledger.llm.hard_negatives import mine_hard_negatives, prune_candidates
from liftledger.sources.literals import create_literal_df
from tests.llm.brute_force import find_hard_negatives
from tests.llm.samples import collect_sorted_rows
from tests.support.events import recording
from tests.support.large import UNSCALABLE_OPERATOR_PATTERN


def make_embeddings_df(spark, rows):
    return create_literal_df(
        spark,
        rows,
        StructType.fromDDL("vec_id long, label int, embedding array<double>"),
    )


def mine_sorted_triples(rows, every, **options):
    return collect_sorted_rows(
        mine_hard_negatives(rows, F.col("vec_id") % every == 0, **options)
    )


def compute_score_intervals(queries, rows, layers):
    rotation = random_rotation(rows.shape[1])
    query_codes = encode(queries @ rotation, 6, halving=True)
    row_codes = encode(rows @ rotation, layers)
    return estimate_inner_products(query_codes, row_codes), compute_error_bounds(
        query_codes,
        np.linalg.norm(queries, axis=1),
        row_codes,
        np.linalg.norm(rows, axis=1),
    )


@pytest.mark.parametrize(
    ("dimensions", "layers"), [(1, 1), (3, 20), (64, 1), (64, 4), (130, 2)]
)
def test_exact_scores_are_within_error_bounds(dimensions, layers):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_cauchy((300, dimensions)).clip(-1e3, 1e3)
    vectors = np.floor(vectors * 10.0 ** rng.integers(4, size=(300, 1)))
    vectors[0] = 0
    estimates, error_bounds = compute_score_intervals(vectors[:50], vectors, layers)
    assert (np.abs(vectors[:50] @ vectors.T - estimates) <= error_bounds).all()


def test_pruning_drops_most_candidates_and_keeps_top_negatives():
    vectors = np.floor(32 * np.random.default_rng(0).standard_normal((8000, 64)))
    estimates, error_bounds = compute_score_intervals(
        vectors[:1], vectors[1:], layers=4
    )
    scores = vectors[1:] @ vectors[0]
    candidates = prune_candidates(
        estimates[0],
        error_bounds[0],
        np.array([7000]),
        np.array([22_000]),
        10,
        scores.take,
    )
    assert set(np.argsort(np.where(scores <= 22_000, -scores, 0))[:10]) <= set(
        candidates
    )
    assert len(candidates) < len(scores) / 3


@pytest.mark.parametrize(
    ("dimensions", "options"), [(8, {}), (70, {"block_rows": 16, "layers": 1})]
)
def test_clusters_with_duplicates_and_label_skew_match_brute_force(
    spark, dimensions, options
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6, dimensions))[rng.integers(6, size=300)] + rng.normal(
        size=(300, dimensions)
    )
    vectors[::3] = vectors[0]
    rows = [
        (i - 20, max(0, i % 7 - 2), list(vector / 8))
        for i, vector in enumerate(vectors)
    ]
    expected = find_hard_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert (
        mine_sorted_triples(make_embeddings_df(spark, rows), 10, **options) == expected
        and len(expected) > 1000
    )


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, 1, [1 / 256]),
        (1, 1, [100 / 256]),
        *((score, 2, [score / 256]) for score in (29, 30, 90, 91)),
    ]
    assert mine_sorted_triples(make_embeddings_df(spark, rows), 1000) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_edge_cases_match_brute_force(spark):
    vectors = [
        [1.0, 1.0],
        [0.9, 1.0],
        [0.5],
        [],
        [0.0, 0.0],
        [-1.0, -0.001],
        [0.6, 0.6, 9.0],
        [0.3, 0.3],
    ]
    rows = [(vec_id, vec_id // 8, vectors[vec_id % 8]) for vec_id in range(17)]
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows += [
        (None, 0, [1.0]),
        (20, None, [1.0]),
        *((30 + i, 1, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    edge_case_df = make_embeddings_df(spark, [*rows, *rows, (3, -1, [5.0])]).selectExpr(
        "*", "0 AS score", "0 AS rank", "0 AS is_anchor"
    )
    assert mine_sorted_triples(edge_case_df, 1) == find_hard_negatives(
        rows, lambda vec_id: True
    )
    assert (
        mine_sorted_triples(make_embeddings_df(spark, []), 1)
        == mine_sorted_triples(make_embeddings_df(spark, rows[1:]), 1000)
        == []
    )


def test_rejects_vector_whose_scores_could_overflow(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        mine_sorted_triples(make_embeddings_df(spark, [(0, 0, [1e9])]), 1)


def test_skewed_label_is_split_across_tasks(spark, tmp_path, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    vectors = np.random.default_rng(2).normal(size=(3000, 4))
    embeddings_df = make_embeddings_df(
        spark,
        [
            (vec_id, min(1, vec_id % 10), list(vector))
            for vec_id, vector in enumerate(vectors)
        ],
    )
    with recording(spark, tmp_path / "events") as events:
        mine_sorted_triples(embeddings_df, 1001, block_rows=50)
    assert max(map(max, events.shuffled_rows_by_stage())) < 700
    assert not any(map(UNSCALABLE_OPERATOR_PATTERN.search, events.plans()))
