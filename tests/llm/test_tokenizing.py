"""Tests that encodings and token counts match the reference libraries, tiktoken and tokenizers."""

import random
import string
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from liftledger.limits import SMALL_GROUP_ROWS
from liftledger.llm import byte_bpe
from liftledger.llm.batches import flatten_bytes, split_at
from liftledger.llm.byte_bpe import decode, encode_documents, read_ranks
from liftledger.llm.corpus import resolve_tokenizer_path
from liftledger.llm.pre_tokens import build_char_class_table, find_pre_token_boundaries
from liftledger.llm.queries import byte_pair_round_trip, document_token_counts
from liftledger.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_words,
)
from liftledger.llm.word_encoder import WORD_PATTERN
from liftledger.llm.workspace import store
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_one_result_per_row,
    make_documents_df,
    read_sample_column,
    collect_sorted_rows,
)

CHARACTER_KINDS = build_char_class_table()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def get_reference_token_counts(file_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file_name)))
    sorted_docs = sorted((doc_id, text or "") for doc_id, text in texts.items())
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in sorted_docs
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            "'''   strevlmdS1²é中.💪\n\t\x85\xa0\u3000\U00031350\U0010ffff", max_size=14
        ),
        min_size=1,
    )
)
def test_pre_tokenization_matches_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    words = split_at(
        data, offsets, find_pre_token_boundaries(data, offsets, CHARACTER_KINDS)
    )
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in regex.findall(WORD_PATTERN, text)
    ]
    assert (
        list(
            zip(words.owners, words.distinct.take(words.codes).to_pylist(), strict=True)
        )
        == expected
    )


def test_sample_corpus_encoding_matches_tiktoken(spark, small_sample_dir, encode):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    texts = sorted(read_sample_column(small_sample_dir, "documents", "text").items())
    expected = [
        (
            doc_id,
            len(token_ids := encode(text)),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(byte_pair_round_trip(spark, small_sample_dir)) == expected
    )


def test_edge_case_rows_round_trip_with_few_broadcast_words(
    unruly_docs, ranks, encode, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    encoded_df = encode_documents(unruly_docs, ranks, head_words=700).withColumn(
        "decoded", decode("ids", ranks)
    )
    assert_one_result_per_row(
        encoded_df,
        [
            (doc_id, encode(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_TEXTS.items()
        ],
    )


def test_word_repeated_across_texts_and_batches_is_encoded_once(
    spark, ranks, encode, configure, monkeypatch
):
    def store_spy(df):
        stored_df = store(df)
        if "word" in df.columns:
            encoded_words.extend(collect_sorted_rows(stored_df.select("word", "ids")))
        return stored_df

    configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "2", SMALL_GROUP_ROWS.key: "0"}
    )
    monkeypatch.setattr(byte_bpe, "store", store_spy)
    encoded_words = []
    words = [" " + "a" * 100, " other", "the"]
    # Every row is duplicated, and different texts share a doc_id.
    rows = 2 * [(i // 3, f"the{words[i % 2] * i}") for i in range(40)]
    encoded_df = encode_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), ranks, head_words=0
    )
    assert sorted(map(tuple, encoded_df.collect())) == sorted(
        (doc_id, encode(text)) for doc_id, text in rows
    )
    assert encoded_words == [(word, encode(word)) for word in words]


def test_very_long_words(spark, ranks, encode):
    texts = {
        1: "a" * 200_001,
        2: "".join(random.Random(1).choices(string.ascii_lowercase, k=100_000)),
    }
    assert collect_sorted_rows(
        encode_documents(make_documents_df(spark, texts), ranks)
    ) == [(doc_id, encode(texts[doc_id])) for doc_id in texts]


def test_merges_lowest_rank_first_then_left_to_right(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"aaaa": 259,
    }
    encoded_df = encode_documents(
        make_documents_df(spark, {1: "abc", 2: "aaa", 3: "aaaaaaa"}), ranks
    )
    assert collect_sorted_rows(encoded_df) == [
        (1, [97, 256]),
        (2, [258, 97]),
        (3, [259, 258, 97]),
    ]


def test_sample_corpus_token_counts_match_reference(spark, small_sample_dir):
    counts = get_reference_token_counts(
        "word_bpe_49k.json", read_sample_column(small_sample_dir, "documents", "text")
    )
    assert collect_sorted_rows(document_token_counts(spark, small_sample_dir)) == [
        (*row, row[2] > 2048) for row in counts
    ]


@pytest.mark.parametrize(
    ("file_name", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_token_counts_match_reference(unruly_docs, file_name, by_word):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file_name)))
    assert TokenCounter.of(tokenizer).ignores_white_space() == by_word
    assert_one_result_per_row(
        count_tokens(unruly_docs, tokenizer),
        get_reference_token_counts(file_name, EDGE_CASE_TEXTS),
    )


def test_fast_path_excludes_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_single_token_words(tokenizer) == vocabulary.keys() - {"abc"}
    assert TokenCounter.of(tokenizer).count("ab abc") == 3


def test_empty_input(no_docs, ranks):
    assert encode_documents(no_docs, ranks).isEmpty()
    assert count_tokens(
        no_docs, Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    ).isEmpty()
