"""Byte-level byte-pair encoding and decoding with Spark's higher-order functions.

``aggregate`` applies the ranked merges to a word's byte array, looking up ranks in a literal. Higher-order functions
are interpreted, so each distinct word in the corpus is encoded only once and stored in a lookup table.

The head of that table, a fixed number of frequent words, is broadcast. The remaining rare words are joined to the table
and their ids are aggregated per text. For that shuffle, each text is encoded as head indices of about two bytes each.
"""

import base64
import json
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.limits import SMALL_GROUP_ROWS
from liftledger.llm.batches import (
    LARGE_SLICE_BYTES,
    TextParts,
    to_list_array,
    flatten_bytes,
    map_slices,
    split_at,
    text_or_empty,
)
from liftledger.llm.corpus import select_most_frequent
from liftledger.llm.pre_tokens import build_char_class_table, find_pre_token_boundaries
from liftledger.llm.workspace import store, workspace
from liftledger.operators.joins import HotKeys, skew_join, composite_key_expr

Ranks = Mapping[bytes, int]

_LONG_WORD, _STEPS_PER_BLOCK = 32, 128
# Long words are never broadcast, regardless of frequency. Up to this many of the most frequent are salted instead.
_SALTED_WORDS = 50
# ``numbers`` holds 1-based indices into the head; 0 is a placeholder for the text's next ``rare`` word.
_ENCODED_TEXT_SCHEMA = "doc_id long, digest long, numbers binary, rare array<string>"
# Rows with the same key are duplicates, so they have the same rare words.
_TEXT_KEY_COLUMNS = ["owner", "digest"]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Ranks, head_words: int = 2**18
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each row, using GPT-2 pre-tokenization and no special tokens.

    At most ``head_words`` words of up to 32 bytes are broadcast; this setting does not affect the result.

    Null or empty texts yield no ids. Long texts are not truncated; the cost of a word grows with its length times the
    number of distinct merges in it. Rows with a null or duplicate id are encoded like any other, empty input gives
    empty output, and other columns are not read.
    """
    spark = docs.sparkSession
    split = partial(
        _split_words,
        kinds=build_char_class_table(),
        can_merge=_find_mergeable_byte_pairs(ranks),
    )
    text = text_or_empty().alias("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("digest"), text
    )
    with workspace(spark) as persist_result:
        partial_counts = map_slices(
            texts,
            partial(_count_words, split=split),
            "word string, count long",
            LARGE_SLICE_BYTES,
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        lexicon = store(
            word_counts.withColumn("ids", encode_word(F.col("word"), ranks))
        )
        frequent_words = select_most_frequent(
            lexicon.filter(F.octet_length("word") <= _LONG_WORD), head_words
        ).toArrow()
        head = spark.sparkContext.broadcast(
            frequent_words.sort_by([("count", "descending")]).drop_columns("count")
        )

        indexed_df = map_slices(
            texts,
            partial(_index_words, split=split, head=head),
            _ENCODED_TEXT_SCHEMA,
            LARGE_SLICE_BYTES,
        )
        indexed_df = indexed_df.withColumn("owner", F.zeroifnull("doc_id"))
        rare_ids = persist_result(_encode_rare_words(indexed_df, lexicon))
    joined_df = skew_join(indexed_df.drop("rare"), rare_ids, _TEXT_KEY_COLUMNS).select(
        "doc_id", "rare_ids", "numbers"
    )
    return map_slices(
        joined_df, partial(_decode_token_ids, head=head), "doc_id long, ids array<int>"
    )


def _encode_rare_words(indexed_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``rare_ids``, in word order, for each text that contains rare words."""
    rare_words = indexed_df.select(
        *_TEXT_KEY_COLUMNS, F.posexplode("rare").alias("place", "word")
    )
    is_hot = F.col("count") > SMALL_GROUP_ROWS.value(lexicon.sparkSession)
    hot_words = lexicon.filter(is_hot & (F.octet_length("word") > _LONG_WORD)).orderBy(
        F.desc("count")
    )
    key_expr = composite_key_expr(["word"])
    hot_keys = HotKeys(
        key_expr,
        [value for (value,) in hot_words.selectExpr(key_expr).take(_SALTED_WORDS)],
        spread_by="owner",
    )
    encoded_df = store(
        skew_join(rare_words, lexicon, "word", "inner", hot_keys).select(
            *_TEXT_KEY_COLUMNS, "place", "ids"
        )
    )
    sorted_words = F.sort_array(F.collect_set(F.struct("place", "ids")))
    return encoded_df.groupBy(_TEXT_KEY_COLUMNS).agg(
        sorted_words["ids"].alias("rare_ids")
    )


def encode_word(word: Column, ranks: Ranks) -> Column:
    """Encode a non-empty word as token ids: start from its bytes and repeatedly merge the leftmost lowest-rank pair."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    byte_ids = _folded_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<int>"
    )
    single_bytes = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    # Pad both ends with a sentinel id that never merges, so every pair has two neighbours.
    sentinel = F.array(F.lit(max(ranks.values()) + 1))
    initial_ids = F.concat(
        sentinel,
        F.transform(single_bytes, lambda byte: byte_ids[F.ascii(byte)]),
        sentinel,
    )
    return _let(
        _build_merge_table(ranks),
        lambda table: _let(
            initial_ids, lambda ids: _apply_merges(ids, table, len(ranks))
        ),
    )


def _apply_merges(initial_ids: Column, table: Column, n_ranks: int) -> Column:
    """Apply the BPE merges. The accumulator holds the current ``ids`` and the merge ``ranks`` of adjacent pairs."""

    def lookup_rank(left: Column, right: Column) -> Column:
        return table[left.bitwiseXOR(right)][right]

    def build_state(ids: Column) -> Column:
        return F.struct(
            ids.alias("ids"),
            F.zip_with(ids, F.slice(ids, 2, F.size(ids)), lookup_rank).alias("ranks"),
        )

    def merge_pair(state: Column, position: Column) -> Column:
        ids, ranks = state["ids"], state["ranks"]
        token = ranks[position - 1]
        size = F.size(ids)
        space = F.lit(" ")
        new_ranks = F.array(
            lookup_rank(ids[position - 2], token), lookup_rank(token, ids[position + 1])
        )
        merged_once = F.struct(
            F.concat(
                F.slice(ids, 1, position - 1),
                F.array(token),
                F.slice(ids, position + 2, size),
            ).alias("ids"),
            F.concat(
                F.slice(ranks, 1, position - 2),
                new_ranks,
                F.slice(ranks, position + 2, size),
            ).alias("ranks"),
        )
        # A merge only creates higher-rank pairs, so in a long word all occurrences of the pair can be merged at once.
        pair_str = F.concat_ws("  ", ids[position - 1], ids[position])
        token_str = token.cast("string")
        ids_str = F.array_join(ids.cast("array<string>"), "  ")
        merged_str = F.replace(
            ids_str, F.concat(space, pair_str, space), F.concat(space, token_str, space)
        )
        merged_all = _let(F.split(merged_str, "  ").cast("array<int>"), build_state)
        return (
            F.when(position.isNull(), state)
            .when(size <= _LONG_WORD, merged_once)
            .otherwise(merged_all)
        )

    def run_step(state: Column, _: Column) -> Column:
        position = F.array_position(state["ranks"], F.array_min(state["ranks"])).cast(
            "int"
        )
        return _let(position, lambda position: merge_pair(state, position))

    # ``aggregate`` cannot exit early, and even a no-op step copies the state. Running in blocks skips most no-op steps.
    max_steps = F.least(F.size(initial_ids) - 3, F.lit(n_ranks + _LONG_WORD))

    def run_block(state: Column, _: Column) -> Column:
        steps = F.array_repeat(F.lit(0), F.least(max_steps, F.lit(_STEPS_PER_BLOCK)))
        return F.when(F.array_min(state["ranks"]).isNull(), state).otherwise(
            F.aggregate(steps, state, run_step)
        )

    blocks = F.array_repeat(F.lit(0), F.ceil(max_steps / _STEPS_PER_BLOCK).cast("int"))
    return F.aggregate(
        blocks,
        build_state(initial_ids),
        run_block,
        lambda acc: F.slice(acc["ids"], 2, F.size(acc["ids"]) - 2),
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and unknown ids are skipped."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Only strings can be concatenated in one pass. Casting between binary and string preserves arbitrary bytes.
    token_lookup = _folded_literal(tokens, "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(token_lookup, token_id)), ""
    ).cast("binary")


def _build_merge_table(ranks: Ranks) -> Column:
    """Build the merge rank lookup, bucketed as ``[left ^ right][right]`` because Spark scans maps linearly."""
    buckets = [{} for _ in range(2 ** (max(ranks.values()) + 1).bit_length())]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            if token[:split_pos] in ranks and token[split_pos:] in ranks:
                left = ranks[token[:split_pos]]
                right = ranks[token[split_pos:]]
                buckets[left ^ right][right] = rank
    return _folded_literal(
        [bucket or None for bucket in buckets], "array<map<string, int>>"
    ).cast("array<map<int, int>>")


def _folded_literal(value: list, data_type: str) -> Column:
    """Build a large literal as a single constant-folded expression instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _find_mergeable_byte_pairs(ranks: Ranks) -> np.ndarray:
    """Return a boolean mask over all byte pairs, marking those that are adjacent in at least one token."""
    is_mergeable = np.zeros(2**16, bool)
    is_mergeable[
        [left << 8 | right for token in ranks for left, right in pairwise(token)]
    ] = True
    return is_mergeable


def _split_words(
    texts: pa.Array, kinds: np.ndarray, can_merge: np.ndarray
) -> TextParts:
    """Split texts at pre-token boundaries and between bytes that can never merge, which breaks up most long words."""
    data, offsets = flatten_bytes(texts)
    is_boundary = find_pre_token_boundaries(data, offsets, kinds)
    is_boundary[1:-1] |= ~can_merge[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return split_at(data, offsets, is_boundary)


def _count_words(texts: pa.RecordBatch, split: Callable[[pa.Array], TextParts]) -> list:
    words = split(texts["text"])
    return [words.distinct, np.bincount(words.codes)]


def _index_words(
    texts: pa.RecordBatch, split: Callable[[pa.Array], TextParts], head: Broadcast
) -> list:
    words = split(texts["text"])
    head_indices = (
        pc.index_in(words.distinct, head.value["word"]).fill_null(-1).to_numpy() + 1
    )
    varints = _encode_varints(head_indices).take(words.codes)
    offsets = varints.offsets.take(
        np.searchsorted(words.owners, np.arange(len(texts) + 1))
    )
    encoded_texts = pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, offsets.buffers()[1], varints.values.buffers()[1]],
    )
    rare_positions = np.flatnonzero(head_indices[words.codes] == 0)
    n_rare = np.bincount(words.owners[rare_positions], minlength=len(texts))
    return [
        texts["doc_id"],
        texts["digest"],
        encoded_texts,
        to_list_array(words.distinct.take(words.codes[rare_positions]), n_rare),
    ]


def _decode_token_ids(texts: pa.RecordBatch, head: Broadcast) -> list:
    word_indices, offsets = _decode_varints(*flatten_bytes(texts["numbers"]))
    rare_ids = texts["rare_ids"].flatten()
    word_indices[word_indices == 0] = len(head.value) + 1 + np.arange(len(rare_ids))
    id_lookup = pa.concat_arrays(
        [
            ids.cast(pa.list_(pa.int32()))
            for ids in (*head.value["ids"].chunks, rare_ids)
        ]
    )
    ids_by_word = id_lookup.take(word_indices - 1)
    return [
        texts["doc_id"],
        pa.ListArray.from_arrays(ids_by_word.offsets.take(offsets), ids_by_word.values),
    ]


def _encode_varints(values: np.ndarray) -> pa.ListArray:
    """Encode each value as a varint: seven bits per byte, least significant first, plus a continuation bit."""
    shifted = values[:, None] >> np.arange(0, 32, 7)
    is_used = shifted > 0
    is_used[:, 0] = True
    return to_list_array(
        (shifted & 0x7F | (shifted > 0x7F) << 7).astype(np.uint8)[is_used],
        is_used.sum(axis=1),
    )


def _decode_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints from the output of ``flatten_bytes``, converting the byte offsets to value offsets."""
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    sizes = np.diff(end_positions, prepend=-1)
    for lookback in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > lookback)
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - lookback] & 0x7F
        )
    return values, np.searchsorted(end_positions, offsets)
