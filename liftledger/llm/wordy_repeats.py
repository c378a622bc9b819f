"""Find repeated passages that contain many words in few bytes.

The core of an n-word passage spans from the last byte of its first word to the first byte of its last word. Identical
passages have identical cores at any position, even if they start or end inside a longer word. Each duplicate core is
then extended on both sides while another occurrence matches. Prose has few short cores, so the shuffle stays small.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import flatten_bytes, map_slices
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import skew_join

_CORE_SCHEMA = "doc_id long, start int, end int, digest binary, margins array<binary>"


def find_repeated_passages(
    texts: DataFrame, min_words: int, max_bytes: int
) -> DataFrame:
    """Return the byte ranges of repeated passages with at least ``min_words`` words in the ``data`` column.

    Ranges may overlap, and cover every such passage shorter than ``max_bytes``. Cores are compared by 128-bit digest.
    """
    with workspace(texts.sparkSession) as store_result:
        extract_cores = partial(_extract_cores, n_words=min_words, max_bytes=max_bytes)
        cores = store(
            _filter_duplicate_keys(
                store(
                    map_slices(
                        texts.select("doc_id", "data"), extract_cores, _CORE_SCHEMA
                    )
                ),
                "digest",
            )
        )
        margins = cores.select("*", F.posexplode("margins").alias("side", "margin"))
        prefixes = margins.withColumn(
            "reach", F.explode(F.sequence(F.lit(0), F.length("margin")))
        )
        prefixes = prefixes.withColumn(
            "margin", F.substring("margin", 1, F.col("reach"))
        )
        start = F.min(F.col("start") - (1 - F.col("side")) * F.col("reach")).alias(
            "start"
        )
        end = F.max(F.col("end") + F.col("side") * F.col("reach")).alias("end")
        by_core = _filter_duplicate_keys(prefixes, "digest", "side", "margin").groupBy(
            "doc_id", F.col("start").alias("core")
        )
        return store_result(by_core.agg(start, end).drop("core"))


def _filter_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return skew_join(
        rows,
        rows.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys),
        keys,
        "left_semi",
    )


def _extract_cores(texts: pa.RecordBatch, n_words: int, max_bytes: int) -> list:
    """Extract the short cores, each with its preceding (reversed) and following bytes, up to the adjacent cores."""
    data, doc_offsets = flatten_bytes(texts["data"])
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[doc_offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])

    ends = word_starts[n_words - 1 :] + 1
    core_indices = np.flatnonzero(ends - word_ends[: len(ends)] < max_bytes)
    doc_indices = np.searchsorted(doc_offsets, word_ends[core_indices], "right") - 1
    within_doc = ends[core_indices] <= doc_offsets[doc_indices + 1]
    core_indices = core_indices[within_doc]
    doc_indices = doc_indices[within_doc]
    starts = word_ends[core_indices]
    ends = ends[core_indices]
    doc_starts = doc_offsets[doc_indices]
    left_bounds = np.maximum.reduce(
        [np.append(0, word_ends + 1)[core_indices], doc_starts, ends - max_bytes]
    )
    right_bounds = np.minimum.reduce(
        [
            np.append(word_starts, len(data))[core_indices + n_words],
            doc_offsets[doc_indices + 1],
            starts + max_bytes,
        ]
    )

    buffer = data.tobytes()
    spans = np.column_stack([left_bounds, starts, ends, right_bounds]).tolist()
    digests = [xxhash.xxh3_128_digest(buffer[start:end]) for _, start, end, _ in spans]
    margins = [
        [buffer[left:start][::-1], buffer[end:right]]
        for left, start, end, right in spans
    ]
    return [
        texts["doc_id"].take(doc_indices),
        starts - doc_starts,
        ends - doc_starts,
        digests,
        margins,
    ]
