"""Vectorized Arrow and NumPy helpers for processing text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices of this size.
_SLICE_BYTES = 2 * 1024**2
# Larger slices have a lower ratio of distinct words to total words.
LARGE_SLICE_BYTES = 8 * 1024**2
_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED_WORD = 64


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``rows`` to the columns of ``schema``. The last input column must be string or binary."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy())
                // slice_bytes
            )
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(slice_ids)), len(batch)]
            ):
                yield pa.RecordBatch.from_arrays(
                    list(func(batch[start:end])), schema=arrow_schema
                )
            # Python workers are reused across tasks and would otherwise hold on to their peak memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus the ``schema`` columns computed per text, which replace any of the same name."""
    computed_schema = StructType.fromDDL(schema)
    keep = [name for name in keep if name not in computed_schema.names]
    rows = docs.select(
        *(named(name) for name in keep if name != "text"), F.col("text").cast("string")
    )

    keep_indices = [rows.columns.index(name) for name in keep]

    def process_slice(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(keep_indices).columns,
            *func(batch.columns[-1].fill_null("")),
        ]

    # Use positional names because Spark cannot pass a column with a dot in its name to Python.
    renamed_df = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    return map_slices(
        renamed_df,
        process_slice,
        StructType([*(rows.schema[name] for name in keep), *computed_schema]),
    )


def named(name: str) -> Column:
    """Return a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


class TextParts(NamedTuple):
    """Dictionary-encoded text parts: the ``distinct`` values, plus each occurrence's code and source text index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TextParts:
    """Split texts into words on ASCII whitespace."""
    words = pc.ascii_split_whitespace(texts)
    return _encode_parts(words, pc.not_equal(words.flatten(), ""))


def split_lines(texts: pa.Array) -> TextParts:
    """Split texts into lines, dropping blank ones."""
    lines = pc.split_pattern(texts, "\n")
    return _encode_parts(
        lines, pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    )


def split_before_spaces(texts: pa.Array) -> TextParts:
    """Split before each space that is guaranteed to follow a non-whitespace character, preserving all bytes.

    Tokens in a byte-level vocabulary never span these boundaries.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = data == ord(" ")
    is_boundary[1:] &= data[:-1] > ord(" ")
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    return split_at(data, offsets, is_boundary)


def split_at(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> TextParts:
    """Split the output of ``flatten_bytes`` at the marked positions, which must include all text offsets."""
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(boundaries, offsets))
    )
    return TextParts(
        parts.dictionary.cast(pa.string()), parts.indices.to_numpy(), text_indices
    )


def _encode_parts(lists: pa.ListArray, wanted: pa.BooleanArray) -> TextParts:
    encoded = lists.flatten().filter(wanted).dictionary_encode()
    text_indices = pc.list_parent_indices(lists).filter(wanted)
    return TextParts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: np.ndarray | int = 1
) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``lengths`` and ``step`` into one array."""
    offsets = lengths_to_offsets(lengths)
    steps = np.repeat(step, lengths) if np.ndim(step) else step
    return (
        np.repeat(starts - offsets[:-1] * step, lengths)
        + np.arange(offsets[-1]) * steps
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class WordCache:
    """Bounded per-task cache of per-word results. It never evicts, since frequent words tend to appear early."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known: dict[str, Any] = {}

    def __call__(self, distinct_words: pa.Array) -> list:
        words = distinct_words.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = words[miss_indices].tolist()
        for index, word, result in zip(
            miss_indices, uncached_words, self._compute(uncached_words), strict=True
        ):
            results[index] = result
            if (
                len(self._known) < _REMEMBERED_WORDS
                and len(word) <= _LONGEST_REMEMBERED_WORD
            ):
                self._known[word] = result
        return results
