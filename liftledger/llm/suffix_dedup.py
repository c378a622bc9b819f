"""Exact substring deduplication: use suffix sorting to remove every passage that occurs more than once in a corpus.

A single suffix array would be many times the size of the corpus. Identical passages share an anchor (``anchors``), so
the array can be partitioned by anchor, and a partition is built (``suffix_buckets``) only if its anchor occurs more
than once. Identical segments are deduplicated and counted before sorting. Segments with a hot anchor are re-segmented
using longer anchors, and finally whole windows, at which point no partition can be large.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.llm.anchors import split_into_segments
from liftledger.llm.batches import flatten_bytes, map_slices, text_or_empty
from liftledger.llm.corpus import deduplicate_by_id
from liftledger.llm.suffix_buckets import ALL_PHASES, GRAM_BYTES, find_repeated_windows
from liftledger.llm.wordy_repeats import find_repeated_passages
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import skew_join, union_all

_SEGMENT_SCHEMA = (
    "doc_id long, origin int, start int, size int, phase byte, anchor long"
)
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep: Sequence[str] = (),
    part_segments: int = 1000,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs elsewhere, in the same or another text.

    All occurrences are removed, including overlapping ones, and matches never span documents. Returns one row per
    document with ``doc_id``, the ``keep`` columns, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as UTF-8
    byte ranges, ``kept_bytes``, and ``kept_text``, which also drops characters split by a span boundary.
    ``part_segments`` is the approximate number of segments sorted together and does not affect the result. If
    ``min_words`` is set, repeated passages of that many words are also removed, regardless of their byte length. Words
    are delimited by ASCII whitespace.

    Null texts are treated as empty. Each text, however long, is segmented and cleaned by a single task, but sorting its
    suffixes is distributed. Rows with a null id are dropped, and rows are deduplicated by id so that copies of a row
    do not match each other.
    """
    if min_bytes <= 2 * GRAM_BYTES:
        raise ValueError(f"a repeat must have more than {2 * GRAM_BYTES} bytes")
    if min_words is not None and min_words < 2:
        raise ValueError("a repeat must have at least 2 words")
    docs = deduplicate_by_id(docs.select("doc_id", "text", *keep))
    text_bytes = text_or_empty().cast("binary")
    anchor_lengths = [min_bytes // 3, min_bytes - min_bytes // 24 - 1, min_bytes]
    texts = docs.select("doc_id", F.lit(0).alias("origin"), text_bytes.alias("data"))
    repeats = _repeats(texts, min_bytes, anchor_lengths, part_segments)
    if min_words is not None:
        repeats = repeats.unionByName(
            find_repeated_passages(texts, min_words, min_bytes)
        )

    repeats_by_doc = repeats.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.array("start", "end"))).alias("_repeats")
    )
    rows = docs.join(repeats_by_doc, "doc_id", "left").select(
        "doc_id", *keep, "_repeats", text_bytes
    )
    return map_slices(
        rows,
        _remove_repeated_spans,
        StructType([*rows.schema.fields[:-2], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def _repeats(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], part_segments: int
) -> DataFrame:
    """Return the repeated byte ranges, possibly overlapping, in ``texts`` (document slices starting at ``origin``)."""
    with workspace(texts.sparkSession) as persist_result:
        segments = _find_candidate_segments(texts, length, anchor_lengths[0])
        first_occurrence = F.min(
            F.struct("doc_id", "origin", "start", "size", "phase")
        ).alias("first")
        distinct_segments = store(
            segments.groupBy("anchor", "digest").agg(
                first_occurrence, F.count("*").alias("copies")
            )
        )
        duplicates = skew_join(
            segments,
            distinct_segments.filter(F.col("copies") > 1).select("digest"),
            "digest",
            "left_semi",
        )
        range_dfs = [
            duplicates.select(
                "doc_id", "start", (F.col("start") + F.col("size")).alias("end")
            )
        ]

        with_counts = skew_join(
            distinct_segments.select("first.*", "anchor"),
            distinct_segments.groupBy("anchor").count(),
            "anchor",
            "inner",
        )
        candidates = _with_segment_bytes(
            with_counts.filter((F.col("count") > 1) | (F.col("phase") == ALL_PHASES)),
            texts,
        )
        is_hot = (F.col("count") > part_segments) & F.lit(len(anchor_lengths) > 1)
        range_dfs.append(
            _sorted_in_parts(candidates.filter(~is_hot), length, part_segments)
        )
        hot_segments = candidates.filter(is_hot).select(
            "doc_id", F.col("start").alias("origin"), "data"
        )
        if not hot_segments.isEmpty():
            range_dfs.append(
                _repeats(hot_segments, length, anchor_lengths[1:], part_segments)
            )
        return persist_result(union_all(range_dfs))


def _find_candidate_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the location and 128-bit ``digest`` of each segment whose anchor occurs more than once."""
    with workspace(texts.sparkSession) as persist_result:
        segment_fn = partial(_segment_batch, length=length, anchor_length=anchor_length)
        segments = store(
            map_slices(texts, segment_fn, f"{_SEGMENT_SCHEMA}, digest binary")
        )
        occurrence_count = F.sum(F.when(F.col("phase") == ALL_PHASES, 2).otherwise(1))
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(occurrence_count.alias("places"))
            .filter(F.col("places") > 1)
        )
        return persist_result(
            skew_join(
                segments, repeated_anchors.select("anchor"), "anchor", "left_semi"
            )
        )


def _segment_batch(texts: pa.RecordBatch, length: int, anchor_length: int) -> list:
    data, offsets = flatten_bytes(texts["data"])
    starts, window_counts, anchors, phases = split_into_segments(
        data, offsets, length, anchor_length
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    sizes = window_counts + length - 1
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    ]
    origins = texts["origin"].to_numpy()[row_indices]
    return [
        texts["doc_id"].take(row_indices),
        origins,
        origins + starts - offsets[row_indices],
        sizes,
        phases,
        anchors,
        digests,
    ]


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``. Segments are grouped by text so that each text is joined only once."""
    segment_struct = F.struct("start", "size", "phase", "anchor", "count")
    segments_by_text = segments.groupBy("doc_id", "origin").agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    rows = texts.join(segments_by_text, ["doc_id", "origin"]).select(
        "doc_id", "origin", "wanted", "data"
    )
    return store(
        map_slices(
            rows, _extract_segment_bytes, f"{_SEGMENT_SCHEMA}, count long, data binary"
        )
    )


def _extract_segment_bytes(texts: pa.RecordBatch) -> list:
    data, offsets = flatten_bytes(texts["data"])
    row_indices = pc.list_parent_indices(texts["wanted"]).to_numpy()
    segments = texts["wanted"].flatten()
    origins = texts["origin"].to_numpy()[row_indices]
    buffer = data.tobytes()
    starts = offsets[row_indices] + segments.field("start").to_numpy() - origins
    sizes = segments.field("size").to_numpy()
    segment_bytes = [
        buffer[start : start + size] for start, size in zip(starts, sizes, strict=True)
    ]
    return [
        texts["doc_id"].take(row_indices),
        origins,
        *segments.flatten(),
        segment_bytes,
    ]


def _sorted_in_parts(segments: DataFrame, length: int, part_segments: int) -> DataFrame:
    def find_partition_repeats(partition: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(partition["data"].combine_chunks())
        is_repeated = find_repeated_windows(
            data, offsets, partition["phase"].to_numpy(), length
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        shift = partition["start"].to_numpy()[row_indices] - offsets[row_indices]
        start, end = (
            pa.array(shift + positions, pa.int32())
            for positions in (run_starts, run_ends - 1 + length)
        )
        return pa.table(
            {
                "doc_id": partition["doc_id"].take(row_indices),
                "start": start,
                "end": end,
            }
        )

    num_partitions = segments.count() // part_segments + 1
    partitioned = segments.select(
        "doc_id",
        "start",
        "phase",
        "data",
        F.pmod(F.xxhash64("anchor"), num_partitions).alias("part"),
    )
    return partitioned.groupBy("part").applyInArrow(
        find_partition_repeats, "doc_id long, start int, end int"
    )


def _remove_repeated_spans(rows: pa.RecordBatch) -> list:
    *passthrough_columns, repeats, texts = rows.columns
    results = []
    for ranges, data in zip(repeats.to_pylist(), texts.to_pylist(), strict=True):
        spans = _merged(ranges or [])
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        chunks = [
            data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
        kept_bytes = b"".join(chunks)
        kept_text = "".join(chunk.decode(errors="ignore") for chunk in chunks)
        results.append(
            (len(data), len(data) - len(kept_bytes), spans, kept_bytes, kept_text)
        )
    return [*passthrough_columns, *map(list, zip(*results, strict=True))]


def _merged(sorted_ranges: list[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted_ranges:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
