"""Test that each pipeline stage removes exactly the injected documents and passages it targets."""

import random
from collections import defaultdict

from tokenizers import Tokenizer

from corpus_pipeline import (
    STAGES,
    cut_repeated_passages,
    keep_known_languages,
    pack_sequences,
    run,
)
from liftledger.llm.corpus import DOCUMENT_COLUMNS, resolve_tokenizer_path
from liftledger.llm.word_encoder import WordEncoder
from liftledger.llm.workspace import store
from tests.llm.samples import make_documents_df, generate_text, collect_sorted_rows
from tests.support.events import recording


def test_each_stage_produces_expected_output(spark):
    clean = {
        doc_id: generate_text(doc_id, 150, "south" if doc_id % 2 else "north")
        for doc_id in range(40)
    }
    clean[40] = generate_text(40, 30_000)
    passage = generate_text(50, 60)
    injected = {
        100: None,
        102: "12345 !!!",
        104: clean[0].replace(" ", "", 1),
        106: clean[2] + " kati",
        108: f"{generate_text(51, 150)}<{passage}",
        110: f"{generate_text(52, 150)}>{passage}",
        112: "kati " * 300,
    }
    docs = make_documents_df(
        spark, clean | injected, lang=lambda doc_id: "south" if doc_id % 2 else "north"
    )
    docs = docs.union(docs.limit(20)).union(
        docs.limit(1).selectExpr("null", *DOCUMENT_COLUMNS[1:])
    )
    texts = clean | injected
    dropped_ids_by_stage = [{100, 102}, {104}, {106}, {112}]
    for (_, stage), dropped_ids in zip(STAGES, dropped_ids_by_stage):
        docs = store(
            stage(
                spark, docs.selectExpr("*", "0 AS score", "0 AS kept", "0 AS spans"), ""
            )
        )
        assert docs.dtypes == list(
            zip(DOCUMENT_COLUMNS, ["bigint", "string", "string", "string", "bigint"])
        )
        output_rows = collect_sorted_rows(docs, "doc_id", "text")
        assert [doc_id for doc_id, _ in output_rows] == sorted(
            texts.keys() - dropped_ids
        )
        texts = dict(output_rows)
    assert texts == clean | {
        108: generate_text(51, 150) + "<",
        110: generate_text(52, 150) + ">",
    }
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, piece_ids in collect_sorted_rows(
        STAGES[-1][1](spark, docs, ""), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc[doc_id] += piece_ids
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == texts


def test_language_filter_keeps_all_rows_without_language_labels(spark, caplog):
    texts = {1: generate_text(1, 60), 2: "12345", 3: None}
    assert (
        dict(
            collect_sorted_rows(
                keep_known_languages(spark, make_documents_df(spark, texts), ""),
                "doc_id",
                "text",
            )
        )
        == texts
    )
    assert "no text has a language" in caplog.text


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(spark):
    # The passages of single-letter words are synthetic test data.
    def generate_letters(seed, count):
        return " ".join(random.Random(seed).choices("abcdefgh", k=count))

    shortest = generate_letters(1, 51)
    affixed = f"pre{generate_letters(2, 60)}post \n"
    fifty_words_a = generate_letters(3, 50)
    fifty_words_b = generate_letters(4, 50)
    # Document 7 concatenates two repeated passages, each below the minimum word count.
    unchanged = {
        5: f"<{fifty_words_a}xyz>",
        6: f"[uvw{fifty_words_b}]",
        7: f"({fifty_words_a}xyzuvw{fifty_words_b})",
        8: generate_letters(5, 90),
    }
    texts = {
        1: f"one <{shortest}> two",
        2: shortest,
        3: f"é[{affixed}] and ({affixed})",
        4: None,
    }
    actual = collect_sorted_rows(
        cut_repeated_passages(spark, make_documents_df(spark, texts | unchanged), ""),
        "doc_id",
        "text",
    )
    assert dict(actual) == {1: "one <> two", 3: "é[] and ()"} | unchanged


def test_language_training_texts_are_not_collected_to_driver(spark, tmp_path):
    def get_language(doc_id):
        return "south" if doc_id % 2 else "north"

    texts = {
        doc_id: generate_text(doc_id, 10_000, get_language(doc_id))
        for doc_id in range(60)
    }
    docs = store(make_documents_df(spark, texts, lang=get_language))
    with recording(spark, tmp_path / "events") as events:
        filtered_df = keep_known_languages(spark, docs, "")
    assert collect_sorted_rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in texts]
    assert (
        max(task["Task Metrics"]["Result Size"] for task in events.of_kind("TaskEnd"))
        < 100_000
    )


def test_vocabulary_is_built_only_on_executors(spark, monkeypatch):
    driver_calls = []
    build_encoder = WordEncoder.of
    text = generate_text(1, 60)
    monkeypatch.setattr(
        WordEncoder,
        "of",
        lambda tokenizer: driver_calls.append(tokenizer) or build_encoder(tokenizer),
    )
    ids = (
        Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert collect_sorted_rows(
        pack_sequences(spark, make_documents_df(spark, {1: text}), ""), "ids"
    ) == [([*ids, 2],)]
    assert not driver_calls


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
