"""Tests that spelling variant groups match a brute-force search over all edits, regardless of block size."""

import random
from itertools import product

import pytest
from pyspark.sql.types import StructType

from liftledger.llm.spelling_variants import count_words, group_variants, extract_words
from liftledger.sources.literals import create_literal_df
from tests.llm.brute_force import group_spelling_variants
from tests.llm.samples import make_documents_df, collect_sorted_rows


def create_word_counts_df(spark, rows):
    return create_literal_df(spark, rows, StructType.fromDDL("word string, n long"))


@pytest.mark.parametrize("block_words", [3, 512])
def test_small_alphabet_words_match_brute_force(spark, block_words):
    rng = random.Random(0)
    words = ("".join(rng.choices("aab\0ÿ💪", k=rng.randrange(9))) for _ in range(2500))
    counts = {
        word: rng.choice([1, 1, 2, 10, 20, 100, 1000, 10**4, 10**5]) for word in words
    }
    assert collect_sorted_rows(
        group_variants(
            create_word_counts_df(spark, counts.items()), block_words=block_words
        )
    ) == group_spelling_variants(counts)


def test_long_words_and_common_prefix_match_brute_force(spark):
    counts = {
        "x" * 12 + "".join(suffix): 1 + len(set(suffix)) ** 4
        for suffix in product("abc", repeat=5)
    }
    counts |= {
        "a" * 200: 1,
        "a" * 201: 10,
        "a" * 100 + "b" + "a" * 100: 100,
        "ab" * 100: 7,
        "ba" * 100: 70,
    }
    assert collect_sorted_rows(
        group_variants(create_word_counts_df(spark, counts.items()), block_words=16)
    ) == group_spelling_variants(counts)


def test_ties_chains_and_edge_case_rows(spark):
    rows = [
        ("color", 1000),
        ("colour", 60),
        ("colour", 40),
        ("colours", 10),
        ("Colour", 100),
        ("olour", 10),
    ]
    rows += [("clour", 11), (None, 5), ("colorr", None), ("kolor", 0)]
    assert collect_sorted_rows(
        group_variants(
            create_word_counts_df(spark, rows).selectExpr("*", "0 AS rank", "0 AS form")
        )
    ) == [
        ("Colour", None, "Colour", 100, 2, None),
        ("clour", None, "clour", 11, 2, None),
        ("color", None, "color", 1000, 1, None),
        ("colour", "color", "color", 100, 5, 1000),
        ("colours", "colour", "color", 10, 1, 100),
        ("olour", "Colour", "Colour", 10, 3, 100),
    ]


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    docs_df = make_documents_df(
        spark, {1: "ÉcOLE, école;Éc0le ab×c Жук", 2: None, 3: "", None: "ÉCOLE ab×c"}
    )
    assert collect_sorted_rows(count_words(extract_words(docs_df), 3, 1)) == [
        ("ab×c", 2),
        ("École", 2),
        ("école", 1),
    ]
    assert collect_sorted_rows(count_words(extract_words(docs_df, 5), 3, 2)) == [
        ("École", 2)
    ]


def test_edge_case_documents(odd_docs, unruly_docs, no_docs):
    base_counts, duplicated_counts = (
        dict(collect_sorted_rows(count_words(extract_words(docs_df), 7, 1)))
        for docs_df in (odd_docs, unruly_docs)
    )
    assert base_counts.keys() == duplicated_counts.keys() and (
        base_counts["ha" * 1500],
        duplicated_counts["ha" * 1500],
    ) == (1, 2)
    assert group_variants(count_words(extract_words(no_docs))).isEmpty()
