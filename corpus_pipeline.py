"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last return the ``documents`` schema.
Extra columns are dropped. Rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, and empty
input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_id,
    join_by_id,
    read_documents,
    resolve_tokenizer_path,
)
from liftledger.llm.exact_dedup import find_exact_duplicates
from liftledger.llm.jaccard_join import jaccard_join
from liftledger.llm.language_id import train_language_model
from liftledger.llm.packing import chunk_documents, pack_pieces
from liftledger.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, SEQUENCE_TOKENS
from liftledger.llm.suffix_dedup import remove_repeated_substrings
from liftledger.llm.workspace import workspace

MIN_LANGUAGE_SCORE = 0.5
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
# A repeated passage is removed if it reaches either threshold. 51 words can be as short as 101 bytes.
MIN_REPEAT_BYTES, MIN_REPEAT_WORDS = 200, 51


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or are not mostly in a language labeled in ``lang``.

    If no text has a ``lang`` label, no model can be trained, so all documents are kept and a warning is logged.
    Long texts are scored without truncation.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    model = train_language_model(docs)
    if not model.languages:
        logging.getLogger(__name__).warning(
            "no text has a language to learn from, so all documents are kept"
        )
        return docs
    predictions = model.predict(docs, keep=DOCUMENT_COLUMNS)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null texts are treated as empty, and long texts are compared without truncation.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return join_by_id(
        docs, find_exact_duplicates(docs).filter(~F.col("kept")), "left_anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null texts and texts with no words never match and are kept. Long texts are compared without truncation.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    components = jaccard_join(docs, SHINGLE_WORDS, SIMILAR_PERCENT, count_links=False)
    return join_by_id(
        docs, components.filter(F.col("doc_id") != F.col("component_id")), "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars``, and drop documents that end up empty.

    Null and empty texts are also dropped. Long texts are processed without truncation.
    """
    cleaned = remove_repeated_substrings(
        docs, MIN_REPEAT_BYTES, keep=["lang", "source"], min_words=MIN_REPEAT_WORDS
    )
    cleaned = cleaned.filter(F.col("kept_text") != "")
    updated = cleaned.withColumns(
        {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    )
    return updated.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null or empty text yields only the end-of-document token. Long texts are split into as many chunks as needed.
    """
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
