"""Test that every operator returns one row per document when all texts are null or empty."""

import pytest

from liftledger.llm import queries
from tests.llm.samples import make_documents_df, collect_sorted_rows

EXPECTED = {
    queries.near_duplicate_components: {"n_shingles": 0},
    queries.repeated_passage_removal: {"n_bytes": 0, "n_spans": 0},
    queries.packed_pieces: {"length": 1, "sequence_id": 0},
    queries.exact_duplicate_groups: {"keep_id": 1, "group_size": 3},
    queries.quality_scores: {"score": 0, "predicted": 0},
    queries.toxicity_scores: {"score": 0, "predicted": 0},
    queries.predicted_languages: {"lang_pred": "und", "score": 0},
    queries.byte_pair_round_trip: {"n_tokens": 0},
    queries.document_token_counts: {"n_tokens": 0, "over_limit": False},
    queries.quality_rule_verdicts: {"n_words": 0, "kept": False},
    queries.secret_findings: {"n_hex": 0, "spans": ""},
}


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    docs = make_documents_df(spark, {1: None, 2: "", 3: None}, lang=lambda _: "north")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_blank_corpus_returns_one_row_per_document(spark, blank_dir, query):
    expected = EXPECTED[query]
    assert collect_sorted_rows(query(spark, blank_dir), "doc_id", *expected) == [
        (doc_id, *expected.values()) for doc_id in (1, 2, 3)
    ]
