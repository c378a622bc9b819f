"""Test that the trie-based Jaccard similarity join finds the same pairs as brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from liftledger.llm.jaccard_join import jaccard_join
from liftledger.llm.queries import near_duplicate_components
from liftledger.llm.set_blocks import (
    TRIE_KEY_COLUMNS,
    pair_across_components,
    find_large_buckets,
    pair_within_blocks,
)
from liftledger.llm.set_trie import OrderedSets, find_similar_sets
from tests.llm.brute_force import jaccard_components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_column,
    collect_sorted_rows,
)
from tests.support.compare import collect_tuples


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
def test_trie_finds_similar_sets_whose_first_common_element_is_marked(percent):
    rng = random.Random(percent)
    members = [sorted(rng.sample(range(9), rng.randint(1, 8))) for _ in range(120)]
    sizes = [len(elements) + rng.choice([0, 0, 1]) for elements in members]
    sets = OrderedSets([np.array(elements) for elements in members], np.array(sizes))
    marked = np.arange(9) % 3 != 1

    def is_match(left, right):
        common = set(members[left]) & set(members[right])
        return (
            100 * len(common) >= percent * (sizes[left] + sizes[right] - len(common))
            and marked[min(common)]
        )

    actual = [
        (indexed, probe)
        for indexed, probes in find_similar_sets(sets, sets, marked, percent)
        for probe in probes
    ]
    assert sorted(actual) == [
        (left, right)
        for left in range(120)
        for right in range(120)
        if is_match(left, right)
    ]


def test_sample_corpus_matches_brute_force(spark, small_sample_dir):
    texts = read_sample_column(small_sample_dir, "documents", "text")
    expected = [row[:3] for row in jaccard_components(texts, 4, 85)]
    assert (
        collect_sorted_rows(near_duplicate_components(spark, small_sample_dir))
        == expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_large_clusters_chains_and_templates_across_small_tries(spark, count_links):
    rng = random.Random(3)
    base = generate_text(3, 100).split()
    chain = generate_text(4, 400).split()

    def apply_random_edits(words):
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(
                ["red", "green", str(rng.random())]
            )
        return words

    near_duplicates = [apply_random_edits(list(base)) for _ in range(150)]
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 8)]
    # Each variant meets the similarity threshold with the template, but not with the other variants.
    template_variants = [
        generate_text(5, 42).split() + [f"{i}/{j}" for j in range(8)] for i in range(20)
    ]
    unlinked = [
        generate_text(6, 42).split() + [f"{i}:{j}" for j in range(8)] for i in range(5)
    ]
    texts = dict(
        enumerate(
            map(
                " ".join,
                [
                    *near_duplicates,
                    *sliding_windows[::-1],
                    *template_variants,
                    *unlinked,
                    generate_text(5, 42).split(),
                ],
            )
        )
    )
    result = jaccard_join(
        make_documents_df(spark, texts),
        shingle_words=3,
        percent=80,
        block_sets=16,
        count_links=count_links,
    )
    assert collect_sorted_rows(result) == [
        row[: 3 + count_links] for row in jaccard_components(texts, 3, 80)
    ]


def count_pair_comparisons(assignments_df):
    """Count how many times each pair of sets is compared."""
    tries = defaultdict(lambda: defaultdict(list))
    pair_counts = Counter()
    for build_block, probe_block, block, set_id in collect_tuples(
        assignments_df, "stored", "probing", "block", "set_id"
    ):
        tries[build_block, probe_block][block].append(set_id)
    for (build_block, probe_block), blocks in tries.items():
        pair_counts.update(
            {
                frozenset(pair)
                for pair in product(blocks[build_block], blocks[probe_block])
                if pair[0] != pair[1]
            }
        )
    return pair_counts


def test_compares_only_cross_component_pairs_exactly_once(spark):
    def get_component(set_id):
        return set_id // 40 * 40 if set_id < 80 else set_id

    bucketed_df = spark.range(100).selectExpr(
        "0L AS bucket", "id AS set_id", "1 AS size"
    )
    roots = spark.createDataFrame(
        [(set_id, get_component(set_id)) for set_id in range(80) if set_id % 40],
        "set_id long, root long",
    )
    expected = Counter(
        frozenset(pair)
        for pair in combinations(range(100), 2)
        if get_component(pair[0]) != get_component(pair[1])
    )
    assert (
        count_pair_comparisons(pair_across_components(bucketed_df, 8, roots))
        == expected
    )


def test_block_assignments_scale_linearly_with_component_size(spark):
    bucketed_df = spark.range(100_000).selectExpr(
        "0L AS bucket", "id AS set_id", "1 AS size"
    )
    first_pass = (
        pair_within_blocks(bucketed_df, find_large_buckets(bucketed_df, 512))
        .groupBy(*TRIE_KEY_COLUMNS)
        .count()
    )
    sizes = [size for (size,) in collect_tuples(first_pass, "count")]
    assert sum(sizes) < 110_000 and max(sizes) < 700
    large_component_df = bucketed_df.filter("set_id > 10").selectExpr(
        "set_id", "10L AS root"
    )
    assert (
        pair_across_components(bucketed_df, 512, large_component_df).count() < 110_000
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d", 2: "A b c d e", 3: "a b c f", 4: "É", 5: "é"}
    result = jaccard_join(make_documents_df(spark, texts), shingle_words=1, percent=80)
    assert collect_sorted_rows(result) == [
        (1, 4, 1, 1),
        (2, 5, 1, 1),
        (3, 4, 3, 0),
        (4, 1, 4, 0),
        (5, 1, 5, 0),
    ]


def test_edge_cases_match_brute_force(unruly_docs):
    assert collect_sorted_rows(jaccard_join(unruly_docs)) == jaccard_components(
        EDGE_CASE_TEXTS, 5, 80
    )


def test_empty_input(no_docs):
    assert jaccard_join(no_docs).isEmpty()
