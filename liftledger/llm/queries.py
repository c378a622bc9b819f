"""Queries that run each operator with its standard parameters on the full ``documents`` table of a data directory.

Texts and token ids are reported as digests. Models are trained on some folds of the document ids, and the remaining
rows are flagged ``held_out`` so that accuracy can be evaluated from the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftledger.llm.byte_bpe import decode, encode_documents, read_ranks
from liftledger.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from liftledger.llm.exact_dedup import find_exact_duplicates
from liftledger.llm.jaccard_join import jaccard_join
from liftledger.llm.language_id import train_language_model
from liftledger.llm.packing import chunk_documents, pack_pieces
from liftledger.llm.quality_classifier import train_line_crf
from liftledger.llm.quality_rules import apply_quality_rules
from liftledger.llm.secret_rules import BASE_RULES
from liftledger.llm.secret_scan import scan_secrets
from liftledger.llm.suffix_dedup import remove_repeated_substrings
from liftledger.llm.token_counts import count_tokens
from liftledger.llm.toxicity import train_toxicity_model

PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by 85 percent Jaccard similarity of four-word shingles."""
    return jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, percent=85, count_links=False
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more and return removal counts with the remaining ``text`` and its digest."""
    cleaned_df = remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=400
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        digest,
        F.col("kept_text").alias("text"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of 1,024 tokens and return each chunk's position."""
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir))
    )
    chunks = chunk_documents(
        read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on four of five folds. Scores of 0.3 or more are classified as good."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_line_crf(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, training on two of three folds. Scores of 0.7 or more are classified as toxic."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, 0.7)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents with the multilingual vocabulary and return digests of the token ids and decoded bytes."""
    ranks = read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return encode_documents(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and word-vocabulary tokens, and flag those exceeding a 2,048-token context."""
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    )
    return count_tokens(read_documents(spark, data_dir), tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > 2048
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and per-group outlier check."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("distance")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's suspected secret spans, with counts and a digest of those matched by the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir), ledger_dir).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
