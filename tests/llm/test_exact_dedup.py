"""Test that block-based deduplication groups texts if and only if they are equal, ignoring ASCII whitespace."""

from pyspark.sql import functions as F

from liftledger.llm import exact_dedup
from liftledger.llm.exact_dedup import find_exact_duplicates
from liftledger.llm.queries import exact_duplicate_groups
from liftledger.llm.reference_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.brute_force import group_exact_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_column,
    collect_sorted_rows,
    run_duckdb_query,
)


def test_sample_corpus_matches_reference(spark, small_sample_dir):
    texts = read_sample_column(small_sample_dir, "documents", "text")
    actual = collect_sorted_rows(exact_duplicate_groups(spark, small_sample_dir))
    assert (
        actual
        == run_duckdb_query(EXACT_DUPLICATE_GROUPS, texts)
        == group_exact_duplicates(texts)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {
        1: "abcd",
        2: "ab cd",
        3: "a\nbcd",
        4: "cdab",
        5: "ab",
        6: "ab\u00a0cd",
        7: None,
        8: " ",
    }
    groups = find_exact_duplicates(make_documents_df(spark, texts), block_chars=2)
    expected = [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 8, 2),
        (8, 8, 2),
    ]
    assert collect_sorted_rows(groups, "doc_id", "keep_id", "group_size") == expected


def test_skewed_blocks_get_consistent_ids_despite_hash_collisions(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: original_hash(*columns)
        % (2 if columns == ("value",) else 2**62),
    )
    monkeypatch.setattr(exact_dedup, "_ROWS_PER_SHARE", 20)
    texts = {doc_id: format(doc_id % 3 and doc_id % 50, "b") for doc_id in range(300)}
    groups = find_exact_duplicates(make_documents_df(spark, texts), block_chars=2)
    assert collect_sorted_rows(groups) == run_duckdb_query(
        EXACT_DUPLICATE_GROUPS, texts
    )


def test_edge_cases_match_reference(unruly_docs):
    actual = collect_sorted_rows(find_exact_duplicates(unruly_docs, block_chars=25_000))
    assert (
        actual
        == run_duckdb_query(EXACT_DUPLICATE_GROUPS, EDGE_CASE_TEXTS)
        == group_exact_duplicates(EDGE_CASE_TEXTS)
    )


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
