"""Rule-based quality filtering: fixed thresholds, followed by robust outlier detection per language and source."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    flatten_bytes,
    map_texts,
    split_lines,
    split_words,
    segment_sums,
)
from liftledger.llm.repetition import (
    count_by_text,
    in_repeated_window,
    is_repeat_occurrence,
)
from liftledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    with_distances,
)
from liftledger.llm.workspace import store, workspace

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Counts of words with a non-letter character, words with an uppercase letter, distinct words, and lines.
_STYLE_COLUMNS = ("n_marked_words", "n_capital_words", "n_distinct_words", "n_lines")
_SYMBOLS = b"#*$%&|<>"
_FEWEST_WORDS = 50
_MOST_REPEATED_PERCENT = 50
_REPEAT_WINDOW = 3
_GLOBAL_GROUP = "*"


def compute_text_statistics(
    docs: DataFrame, keep_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the following statistics for each row. All counts are 0 for a null or blank text.

    ``n_words``: runs of characters other than ASCII whitespace. ``word_chars``: code points in those words.
    ``n_symbols``: characters in ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: words covered by a trigram that occurs at least twice in the text. ``base_failed``: whether the
    text has fewer than 50 words, or more than half of them are repeated. Even a very long text is processed in full
    by a single task.
    """
    return _with_statistics(docs, keep_cols, STATISTIC_COLUMNS)


def apply_quality_rules(docs: DataFrame, max_sigma: float = 6.0) -> DataFrame:
    """Return each row's ``doc_id``, ``compute_text_statistics`` columns, ``kept`` flag and squared robust ``distance``.

    Texts that pass the fixed thresholds are grouped by ``lang`` and ``source``, with null treated as a regular value,
    and compared on word length, non-letter characters, capitalization, lexical diversity and line length. Each group's
    fit is shrunk towards its language's fit, more strongly for smaller groups, and each language's fit is shrunk
    towards the corpus fit in the same way. A text is rejected if its Mahalanobis distance exceeds the chi-square
    quantile equivalent to ``max_sigma`` standard deviations. The default is loose because short texts vary more than
    normally distributed data would.

    Null and blank texts fail the thresholds and have a null distance. Length alone never makes a text an outlier.
    Texts with identical statistics are deduplicated before fitting, so duplicates neither bias the fit nor become
    outliers relative to each other.
    """
    transformed, std_errors = zip(*_transformed_statistics(), strict=True)
    with workspace(docs.sparkSession) as persist_result:
        key_structs = {
            "group": F.struct("lang", "source"),
            "language": F.struct("lang"),
        }
        key_cols = (
            F.to_json(fields, {"ignoreNullFields": "false"}).alias(name)
            for name, fields in key_structs.items()
        )
        stats_df = store(
            _with_statistics(
                docs.select("doc_id", "text", *key_cols),
                ("doc_id", *key_structs),
                STATISTIC_COLUMNS + _STYLE_COLUMNS,
            )
        )
        points = stats_df.filter(~F.col("base_failed")).withColumn(
            "point", F.array(*transformed)
        )

        # Floor each standard deviation at half the corpus's mean standard error, however uniform a source is.
        min_stddevs = [
            (std_error or 1.0) / 2
            for std_error in points.agg(*map(F.avg, std_errors)).first()
        ]
        global_group = F.lit(_GLOBAL_GROUP)
        no_parent = F.lit(None).cast("string")
        levels = F.stack(
            F.lit(3),
            "group",
            "language",
            "language",
            global_group,
            global_group,
            no_parent,
        ).alias("group", "parent")
        fits = fit_groups(
            store(points.select(*key_structs, "point").distinct()).select(
                levels, "point"
            ),
            min_stddevs,
        )

        distances_df = with_distances(points, fits, len(min_stddevs)).select(
            *stats_df.columns, "distance"
        )
        combined_df = distances_df.unionByName(
            stats_df.filter("base_failed"), allowMissingColumns=True
        )
        is_kept = ~F.col("base_failed") & (
            F.col("distance") <= chi_square_quantile(len(min_stddevs), max_sigma)
        )
        return persist_result(
            combined_df.select(
                "doc_id",
                *STATISTIC_COLUMNS,
                "base_failed",
                is_kept.alias("kept"),
                "distance",
            )
        )


def _transformed_statistics() -> list[tuple[Column, Column]]:
    """Return statistics that vary in ordinary prose, transformed to be roughly normal, with per-text standard errors."""
    n_words = F.col("n_words")
    # Standard error of an arcsine-transformed proportion, and approximately that of the log of a mean length.
    std_error = 0.5 / F.sqrt(n_words)
    proportions = (
        F.col(name) / n_words
        for name in ("n_marked_words", "n_capital_words", "n_lines")
    )
    return [
        (F.log(F.col("word_chars") / n_words), std_error),
        (F.log("n_distinct_words") / F.log(n_words), std_error / F.log(n_words)),
        *((F.asin(F.sqrt(proportion)), std_error) for proportion in proportions),
    ]


def _with_statistics(
    docs: DataFrame, keep_cols: tuple[str, ...], names: tuple[str, ...]
) -> DataFrame:
    stats_df = map_texts(
        docs,
        partial(_compute_batch_statistics, names=names),
        ", ".join(f"{name} long" for name in names),
        keep_cols,
    )
    is_repetitive = 100 * F.col("n_repeat_words") > _MOST_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < _FEWEST_WORDS) | is_repetitive
    )


def _compute_batch_statistics(texts: pa.Array, names: tuple[str, ...]) -> list:
    words = split_words(texts)
    lines = split_lines(texts)
    word_bytes, offsets = flatten_bytes(words.distinct)

    def expand_to_words(distinct_values: np.ndarray | pa.Array) -> np.ndarray:
        return np.asarray(distinct_values)[words.codes]

    inputs_by_statistic = {
        "n_words": (words, None),
        "word_chars": (words, expand_to_words(pc.utf8_length(words.distinct))),
        "n_symbols": (
            words,
            expand_to_words(
                segment_sums(np.isin(word_bytes, list(_SYMBOLS), kind="table"), offsets)
            ),
        ),
        "n_dup_lines": (lines, is_repeat_occurrence(lines.codes, lines.owners)),
        "n_repeat_words": (
            words,
            in_repeated_window(words.codes, words.owners, _REPEAT_WINDOW),
        ),
        "n_marked_words": (words, ~expand_to_words(pc.utf8_is_alpha(words.distinct))),
        "n_capital_words": (
            words,
            expand_to_words(
                pc.not_equal(pc.utf8_lower(words.distinct), words.distinct)
            ),
        ),
        "n_distinct_words": (words, ~is_repeat_occurrence(words.codes, words.owners)),
        "n_lines": (lines, None),
    }
    return [count_by_text(*inputs_by_statistic[name], len(texts)) for name in names]
