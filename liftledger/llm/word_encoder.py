"""Batch-encode texts with a byte-level ``tokenizers`` vocabulary, at a fraction of that library's cost.

Each distinct word in a batch is encoded once. Nearly all words take the fast path: they are concatenated and passed to
``tiktoken``, which uses the same merges as ranks. Words that have trailing whitespace, contain special tokens or are
very long fall back to the original tokenizer.
"""

import zlib
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from liftledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    split_before_spaces,
)
from liftledger.llm.repetition import count_by_text

# Pre-tokenization regex used by GPT-2-style tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ORDINARY_WORD_PATTERN = r"^ [^\pZ\pC]{1,64}$"


@dataclass(frozen=True)
class WordEncoder:
    tokenizer: Tokenizer
    by_rank: tiktoken.Encoding
    token_lengths: np.ndarray

    @staticmethod
    def of(tokenizer: Tokenizer) -> "WordEncoder":
        """Build an encoder from a tokenizer. Token ids must follow merge order, as in any trained vocabulary."""
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "the tokenizer must be byte-level, with the usual pattern and no prefix space"
            )
        if tokenizer.normalizer or tokenizer.truncation or tokenizer.padding:
            raise ValueError("the tokenizer must not normalize, truncate or pad")
        byte_decoder = _build_byte_alphabet()
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        encoding = tiktoken.Encoding(
            "words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return WordEncoder(
            tokenizer,
            encoding,
            np.bincount(list(ranks.values()), list(map(len, ranks))).astype(int),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        words = split_before_spaces(texts)
        is_fast_path = pc.match_substring_regex(words.distinct, _ORDINARY_WORD_PATTERN)
        for added_token in self.tokenizer.get_added_tokens_decoder().values():
            is_fast_path = pc.and_not(
                is_fast_path, pc.match_substring(words.distinct, added_token.content)
            )
        fast_path_words = words.distinct.filter(is_fast_path)
        fallback_words = words.distinct.filter(pc.invert(is_fast_path))
        encoded = pa.concat_arrays(
            [self._one_by_one(fallback_words), self._all_at_once(fast_path_words)]
        )
        encoded_indices = pc.rank(is_fast_path, tiebreaker="first").to_numpy() - 1
        ids_per_word = encoded.take(encoded_indices[words.codes])
        return ids_per_word.flatten().to_numpy(), count_by_text(
            words, ids_per_word.value_lengths().to_numpy(), len(texts)
        )

    def _all_at_once(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        ids = self.by_rank.encode_to_numpy(data.tobytes().decode()).view(np.int32)
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), offsets)
            ),
        )

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        ids = [
            self.tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )


class LazyEncoder:
    """Holds a tokenizer file compressed for serialization, and builds its ``WordEncoder`` on first use."""

    def __init__(self, tokenizer_path: Path):
        self._definition = zlib.compress(tokenizer_path.read_bytes())
        self._encoder: WordEncoder | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._encoder is None:
            self._encoder = WordEncoder.of(
                Tokenizer.from_buffer(zlib.decompress(self._definition))
            )
        return self._encoder.encode(texts)


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the non-printable bytes they encode. Printable bytes represent themselves."""
    printable = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=256)
    )
