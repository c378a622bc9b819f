"""Tests that deduplication removes exactly the bytes a brute-force search finds in repeated windows."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from liftledger.llm import suffix_dedup
from liftledger.llm.anchors import split_into_segments
from liftledger.llm.batches import lengths_to_offsets, concat_ranges
from liftledger.llm.queries import repeated_passage_removal
from liftledger.llm.suffix_buckets import find_repeated_windows
from liftledger.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.brute_force import remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_column,
    collect_sorted_rows,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"b", b"ab", b"\0\xff\0", b"the same words"]),
        st.integers(1, 12),
    ),
    max_size=10,
).map(lambda runs: b"".join(chunk * repeats for chunk, repeats in runs))


def collect_digests(deduped_df):
    return collect_sorted_rows(
        deduped_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept_bytes, 256)"
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, max_size=5),
    st.integers(17, 41),
    st.integers(1, 17),
)
def test_segment_sort_finds_all_repeated_windows(texts, length, anchor_length):
    texts = [*texts, b"-" * length]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = {
        offset + start: text[start : start + length]
        for offset, text in zip(offsets, texts)
        for start in range(len(text) - length + 1)
    }
    starts, counts, _, phases = split_into_segments(
        data, offsets, length, anchor_length
    )
    assert concat_ranges(starts, counts).tolist() == list(windows)

    positions = concat_ranges(starts, counts + length - 1)
    window_frequencies = Counter(windows.values())
    repeated = find_repeated_windows(
        data[positions], lengths_to_offsets(counts + length - 1), phases, length
    )
    assert positions[repeated].tolist() == [
        position
        for position, window in windows.items()
        if window_frequencies[window] > 1
    ]


def test_sample_corpus_matches_brute_force(spark, small_sample_dir):
    texts = read_sample_column(small_sample_dir, "documents", "text")
    assert collect_sorted_rows(
        repeated_passage_removal(spark, small_sample_dir)
    ) == remove_repeated_passages(texts, 400, with_text=True)


def test_frequent_passages_are_sorted_in_bounded_partitions(spark, monkeypatch):
    original_sort = suffix_dedup._sorted_in_parts
    max_partition_sizes = []

    def sort_spy(segments_df, *args):
        max_partition_sizes.append(
            max(Counter(segments_df.select("anchor").collect()).values(), default=0)
        )
        return original_sort(segments_df, *args)

    monkeypatch.setattr(suffix_dedup, "_sorted_in_parts", sort_spy)
    rng = random.Random(1)
    passages = [generate_text(7, 20), generate_text(8, 20)[:44], "la " * 30]
    texts = {
        doc_id: generate_text(doc_id, 6)
        + rng.choice(passages)
        + generate_text(-doc_id - 0.5, 6)
        for doc_id in range(100, 400)
    }
    assert collect_digests(
        remove_repeated_substrings(
            make_documents_df(spark, texts), 50, part_segments=10
        )
    ) == remove_repeated_passages(texts, 50)
    assert len(max_partition_sizes) == 3 and max(max_partition_sizes) <= 10


def test_kept_text_drops_multibyte_characters_split_by_spans(spark):
    # The two accented letters share their first UTF-8 byte, so that byte is part of the repeated span.
    texts = {
        1: "<0123456789abcdefghijé>",
        2: "[0123456789abcdefghijè]",
        3: "0123456789",
        4: "abcdefghij",
    }
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, texts, source=str), 20, keep=["source"]
    )
    assert collect_sorted_rows(
        deduped_df, "source", "spans", "kept_bytes", "kept_text"
    ) == [
        ("1", [{"start": 1, "end": 22}], b"<\xa9>", "<>"),
        ("2", [{"start": 1, "end": 22}], b"[\xa8]", "[]"),
        ("3", [], b"0123456789", "0123456789"),
        ("4", [], b"abcdefghij", "abcdefghij"),
    ]


def test_edge_case_rows(unruly_docs):
    assert collect_digests(
        remove_repeated_substrings(unruly_docs, 24)
    ) == remove_repeated_passages(EDGE_CASE_TEXTS, 24)


def test_empty_input(no_docs):
    assert remove_repeated_substrings(no_docs).isEmpty()
