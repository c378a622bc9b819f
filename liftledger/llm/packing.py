"""Tokenize documents and pack them into as few training sequences as possible."""

import zlib
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from liftledger.llm.batches import (
    LARGE_SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    map_slices,
    concat_ranges,
    text_or_empty,
)
from liftledger.llm.corpus import deduplicate_by_id
from liftledger.llm.packing_plan import PackingPattern, plan_sequences
from liftledger.llm.word_encoder import LazyEncoder, WordEncoder
from liftledger.llm.workspace import store, workspace
from liftledger.operators.ordered import add_global_row_number
from liftledger.sources.literals import create_literal_df

# Longer sequences are planned in multi-token units, to keep the size of the plan bounded.
_PLANNED_UNITS = 1024
_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"
)
_SLOT_SCHEMA = "units int, first long, last long, per_sequence int, first_sequence long"


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer | Path, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text with a byte-level tokenizer, append ``end_id``, and split into pieces of up to ``capacity``.

    Only a document's first piece can be shorter. Returns one row per piece: ``doc_id``, ``piece`` (zero-based),
    ``start`` (its token offset), ``length``, ``ids`` and ``ids_crc32``, their checksum as little-endian 32-bit integers.

    A null or empty text yields one piece containing only the end id. Rows with a null id are dropped, and the rest are
    deduplicated by id. A tokenizer given as a path is loaded only in the tasks, keeping its tables off the driver.
    """
    encoder = (
        LazyEncoder(tokenizer)
        if isinstance(tokenizer, Path)
        else WordEncoder.of(tokenizer)
    )
    chunk_fn = partial(_chunk_batch, encoder=encoder, end_id=end_id, capacity=capacity)
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", text_or_empty()
    )
    return map_slices(texts, chunk_fn, _PIECE_SCHEMA, LARGE_SLICE_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Only the length histogram is collected.
    Pieces of equal length are assigned in id order. Other columns are shuffled only once.
    """
    with workspace(pieces.sparkSession) as persist:
        pieces = store(pieces.drop("sequence_id", "offset"))
        return persist(
            pieces.join(
                _assign_sequences(pieces.select("doc_id", "piece", "length"), capacity),
                ["doc_id", "piece"],
            )
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the ``ids`` of each ``sequence_id``, with its pieces' ``doc_ids`` and ``offsets`` for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    columns = (
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr("sequence_id", *columns)
    )


def _assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    tokens_per_unit = -(-capacity // _PLANNED_UNITS)
    length = F.col("length")
    units = F.least(
        F.ceil(length / tokens_per_unit), F.lit(capacity // tokens_per_unit)
    ).cast("int")
    length_error = F.raise_error(f"a piece must have 1 to {capacity} tokens")
    pieces_with_units = pieces.withColumn(
        "units", F.when(length.between(1, capacity), units).otherwise(length_error)
    )
    histogram = np.zeros(capacity // tokens_per_unit + 1, np.int64)
    for size, count in pieces_with_units.groupBy("units").count().collect():
        histogram[size] = count
    slots = create_literal_df(
        pieces.sparkSession,
        _build_slots(plan_sequences(histogram), histogram),
        StructType.fromDDL(_SLOT_SCHEMA),
    )

    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "piece")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        add_global_row_number(pieces_with_units, ["units", "doc_id", "piece"], "number")
        # Safe to broadcast: a plan has at most a few patterns per unit of capacity, regardless of the piece count.
        .join(F.broadcast(slots), "units")
        .filter("number BETWEEN first AND last")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (number - first) div per_sequence")
        )
        .select(
            "doc_id",
            "piece",
            "sequence_id",
            (F.sum(length).over(cumulative_window) - length).alias("offset"),
        )
    )


def _build_slots(plan: list[PackingPattern], histogram: np.ndarray) -> list[tuple]:
    """Allocate a range of piece row numbers (1-based, ordered by length) to each length in each pattern."""
    last_assigned = lengths_to_offsets(histogram).tolist()
    first_sequence = 0
    slots = []
    for lengths, repeats in plan:
        for length, per_sequence in Counter(lengths).items():
            first = last_assigned[length] + 1
            last_assigned[length] += per_sequence * repeats
            slots.append(
                (length, first, last_assigned[length], per_sequence, first_sequence)
            )
        first_sequence += repeats
    return slots


def _chunk_batch(
    docs: pa.RecordBatch, encoder: WordEncoder | LazyEncoder, end_id: int, capacity: int
) -> list:
    ids, token_counts = encoder.encode(docs.columns[-1])
    ids, token_counts = (
        np.insert(ids, np.cumsum(token_counts), end_id).astype("<i4", copy=False),
        token_counts + 1,
    )
    n_pieces = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    piece_ends = (
        token_counts[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(piece_ends, capacity)
    checksums = [
        zlib.crc32(ids[start:end])
        for start, end in pairwise(lengths_to_offsets(lengths))
    ]
    return [
        docs["doc_id"].take(doc_indices),
        piece_indices,
        piece_ends - lengths,
        lengths,
        to_list_array(ids, lengths),
        checksums,
    ]
