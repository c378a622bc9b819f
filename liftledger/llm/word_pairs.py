"""Extract word n-grams as 64-bit hashed ids, and sum their weights for each text.

Weights stay in a DataFrame, however many there are. Tasks receive only a Bloom filter of its keys, so each text
contributes just its distinct informative n-grams to the join. The weights are broadcast if they fit a size limit.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.limits import BLOOM_FILTER_BYTES, BROADCAST_BATCH_ROWS
from liftledger.llm.batches import (
    to_list_array,
    hash_strings,
    map_slices,
    map_texts,
    is_run_start,
    split_words,
    text_or_empty,
)
from liftledger.llm.workspace import store
from liftledger.operators.joins import skew_join

# Sentinel ids: ANY is a wildcard in a key, and TEXT_START is the context of a text's first word.
ANY, TEXT_START = 0, 1

_FEWEST_CELLS, _BITS_PER_PAIR = 2**16, 4


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash words to 64-bit ids, ignoring case and any leading or trailing punctuation and symbols."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", ""
    )
    return hash_strings(normalized).view(np.int64)


@dataclass(frozen=True)
class PairBloomFilter:
    """A blocked Bloom filter in which each id pair sets a few bits of a single 64-bit cell."""

    cells: np.ndarray

    def passes(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that match the filter, which may include false positives."""
        keys = contexts ^ (words >> 1)
        cells = self.cells[(keys >> 6 * _BITS_PER_PAIR) % len(self.cells)]
        indices = np.flatnonzero(cells)
        for bit in range(_BITS_PER_PAIR):
            indices = indices[
                cells[indices] >> (keys[indices] >> 6 * bit & 63) & 1 == 1
            ]
        return indices


def build_pair_filter(pairs: DataFrame) -> PairBloomFilter:
    """Build a Bloom filter over the ``context`` and ``word`` columns of a materialized DataFrame.

    The filter has one cell per row, subject to a minimum size and capped by ``BLOOM_FILTER_BYTES`` for broadcasting.
    """
    n_cells = min(
        max(pairs.count(), _FEWEST_CELLS),
        max(1, BLOOM_FILTER_BYTES.value(pairs.sparkSession) // 8),
    )
    keys = pairs.selectExpr("context ^ shiftright(word, 1) AS key")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_PAIR)
    )
    cell_index = F.pmod(F.shiftright("key", 6 * _BITS_PER_PAIR), F.lit(n_cells))
    nonzero_cells = (
        keys.groupBy(cell_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return PairBloomFilter(cells)


def extract_occurrences(
    examples: DataFrame, wanted: PairBloomFilter | None = None
) -> DataFrame:
    """Return each ``word`` with its ``context``, the word ``before`` that, and its text's ``label`` and ``fold``.

    If ``wanted`` is given, only (context, word) pairs matching that filter are returned, including false positives.
    """
    texts = examples.select("label", "fold", text_or_empty().alias("text"))
    schema = "label int, fold int, before long, context long, word long"
    return map_slices(texts, partial(_extract_batch_occurrences, wanted=wanted), schema)


def sum_word_weights(
    docs: DataFrame, weights: DataFrame, known: PairBloomFilter
) -> DataFrame:
    """Replace each row's ``text`` with its word count ``n_words`` and its ``total`` weight under the row's ``model``.

    A word w preceded by v contributes the summed ``weight`` of (ANY, w), (v, ANY) and (v, w). ``known`` is the result
    of ``build_pair_filter`` for ``weights``.
    """
    passthrough_columns = [name for name in docs.columns if name != "text"]
    schema = "n_words long, pairs array<struct<context: long, word: long, times: long>>"
    with_pairs = map_texts(
        docs, partial(_extract_known_pairs, known=known), schema, passthrough_columns
    )
    # Ids may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    rows = store(with_pairs.withColumn("row", F.monotonically_increasing_id()))

    if weights.count() <= BROADCAST_BATCH_ROWS.value(docs.sparkSession) // len(
        weights.columns
    ):
        weights = F.broadcast(weights)
    matched = skew_join(
        rows.select("row", "model", F.inline("pairs")),
        weights,
        ["model", "context", "word"],
        "inner",
    )
    totals = matched.groupBy("row").agg(
        F.sum(F.col("times") * F.col("weight")).alias("total")
    )
    return rows.join(totals, "row", "left").select(
        *passthrough_columns, "n_words", F.zeroifnull("total").alias("total")
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's id and the index of the text it belongs to."""
    words = split_words(texts)
    return hash_words(words.distinct)[words.codes], words.owners


def _previous_word_ids(ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return np.where(is_run_start(text_indices), TEXT_START, np.roll(ids, 1))


def _extract_batch_occurrences(
    texts: pa.RecordBatch, wanted: PairBloomFilter | None
) -> list:
    words, text_indices = _tokenize_words(texts["text"])
    contexts = _previous_word_ids(words, text_indices)
    selection = slice(None) if wanted is None else wanted.passes(contexts, words)
    id_columns = (
        ids[selection]
        for ids in (_previous_word_ids(contexts, text_indices), contexts, words)
    )
    return [
        texts["label"].take(text_indices[selection]),
        texts["fold"].take(text_indices[selection]),
        *id_columns,
    ]


def _extract_known_pairs(texts: pa.Array, known: PairBloomFilter) -> list:
    words, text_indices = _tokenize_words(texts)
    contexts = _previous_word_ids(words, text_indices)
    wildcards = np.full(len(words), ANY)
    match_tables = []
    for left, right in ((wildcards, words), (contexts, wildcards), (contexts, words)):
        matches = known.passes(left, right)
        match_tables.append(
            pa.table(
                {
                    "owner": text_indices[matches],
                    "context": left[matches],
                    "word": right[matches],
                }
            )
        )
    grouped = pa.concat_tables(match_tables).group_by(
        ["owner", "context", "word"], use_threads=False
    )
    pair_counts = grouped.aggregate([([], "count_all")]).sort_by("owner")
    fields = [pair_counts[name].to_numpy() for name in ("context", "word", "count_all")]
    pairs = pa.StructArray.from_arrays(fields, ["context", "word", "times"])
    n_words, n_pairs = (
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, pair_counts["owner"].to_numpy())
    )
    return [n_words, to_list_array(pairs, n_pairs)]
