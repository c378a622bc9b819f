"""Test that sequence packing preserves every token, respects capacity and leaves little unused space."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from liftledger.llm import packing_plan
from liftledger.llm.corpus import resolve_tokenizer_path
from liftledger.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from liftledger.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_sequences,
)
from liftledger.llm.queries import packed_pieces
from tests.llm.brute_force import min_sequence_count
from tests.llm.samples import EDGE_CASE_TEXTS, read_sample_column, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))


def expected_pieces(tokenizer, texts, capacity):
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        yield from (
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(pairwise(boundaries))
        )


def validate_and_count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and end <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("seed", range(12))
def test_plan_preserves_length_histogram(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 90))
    histogram = np.append(
        0, rng.integers(0, 10 ** (seed + 1), capacity) * (rng.random(capacity) < 0.7)
    )
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(histogram):
        assert sum(lengths) <= capacity and repeats > 0
        for length in lengths:
            planned_counts[length] += repeats
    assert [
        planned_counts[length] for length in range(capacity + 1)
    ] == histogram.tolist()


def test_repeat_counts_satisfy_optimality_conditions(monkeypatch):
    monkeypatch.setattr(packing_plan, "_NEGLIGIBLE_GAIN", 1e-6)
    histogram = np.append(0, np.random.default_rng(1).integers(0, 500, 30))
    patterns = enumerate_exact_patterns(histogram)
    token_fractions = (
        np.array([np.bincount(pattern, pattern, 31) for pattern in patterns]) / 30
    )
    repeats = fit_repeat_counts(patterns, histogram)
    gains = token_fractions @ (
        histogram * np.arange(31) / 30 - repeats @ token_fractions
    )
    assert (
        repeats.min() >= 0
        and gains.max() < 1e-5
        and np.abs(gains[repeats > 0]).max() < 1e-5
    )


def test_small_plans_are_near_optimal():
    gap_counts = Counter()
    for lengths in np.random.default_rng(2).integers(3, 15, (100, 8)).tolist():
        n_sequences = sum(
            repeats for _, repeats in plan_sequences(np.bincount(lengths, minlength=21))
        )
        gap_counts[n_sequences - min_sequence_count(lengths, 20)] += 1
    assert gap_counts.keys() <= {0, 1} and gap_counts[0] >= 95


def test_pattern_packing_outperforms_best_fit_decreasing():
    histogram = np.bincount([40, 30, 30] * 3000, minlength=101)
    assert sum(repeats for _, repeats in plan_sequences(histogram)) == 3000
    assert sum(repeats for _, repeats in best_fit_decreasing(histogram, 100)) == 3500


def test_sample_corpus_matches_reference_with_low_padding(spark, sample_dir, tokenizer):
    pieces = list(
        expected_pieces(
            tokenizer, read_sample_column(sample_dir, "documents", "text"), 1024
        )
    )
    packed_df = packed_pieces(spark, sample_dir)
    expected = [
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in pieces
    ]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        validate_and_count_sequences(packed_df, 1024)
        <= 1.01 * sum(len(ids) for *_, ids in pieces) / 1024
    )


@pytest.mark.parametrize("capacity", [64, 2500])
def test_edge_cases_round_trip_through_packing(unruly_docs, tokenizer, capacity):
    packed_df = pack_pieces(
        chunk_documents(unruly_docs, tokenizer, 2, capacity), capacity
    )
    validate_and_count_sequences(packed_df, capacity)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    unpacked = [
        (*piece_key, sequences[sequence_id][offset : offset + length])
        for *piece_key, sequence_id, offset, length in placements
    ]
    assert unpacked == list(expected_pieces(tokenizer, EDGE_CASE_TEXTS, capacity))


def test_empty_input(no_docs, tokenizer):
    assert pack_pieces(chunk_documents(no_docs, tokenizer, 2)).isEmpty()


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(
            no_docs,
            Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json"))),
            2,
        )
