"""Count tokens without materializing them.

Most words encode to a single token. These are precomputed by encoding each vocabulary entry on its own. Pre-tokens in
that set count as one token, and only the rest go through the BPE merges.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from liftledger.llm.batches import TextParts, WordCache, map_texts, split_words
from liftledger.llm.repetition import count_by_text


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, UTF-8 size ``n_bytes`` and BPE token count ``n_tokens`` for each row.

    No special tokens are added and nothing is truncated; a special token appearing in the text counts as one token.
    Null or empty texts have zero bytes and tokens. Each text, however long, is counted in full by a single task.
    """
    counter = TokenCounter.of(tokenizer)
    split = split_words if counter.ignores_white_space() else _as_single_parts
    count_batch = partial(
        _count_batch_tokens, split=split, count=WordCache(partial(map, counter.count))
    )
    return map_texts(docs, count_batch, "n_bytes long, n_tokens long", keep)


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to one token. A vocabulary entry only qualifies if the merges produce it."""
    model = tokenizer.model
    candidates = {
        token.removesuffix(model.end_of_word_suffix or "")
        for token in tokenizer.get_vocab(False)
    }
    return frozenset(word for word in candidates if len(model.tokenize(word)) == 1)


@dataclass(frozen=True)
class TokenCounter:
    tokenizer: Tokenizer
    whole: frozenset[str]
    added: re.Pattern

    @staticmethod
    def of(tokenizer: Tokenizer) -> "TokenCounter":
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            not isinstance(tokenizer.model, models.BPE)
            or tokenizer.model.dropout
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(
                "the tokenizer must be BPE without dropout, and have a pre-tokenizer"
            )
        if any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in added_tokens
        ):
            raise ValueError("added tokens must be matched literally")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        return TokenCounter(tokenizer, find_single_token_words(tokenizer), pattern)

    def count(self, text: str) -> int:
        chunks = self.added.split(text)
        total = len(chunks) - 1
        for chunk in chunks:
            for pre_token in self._pre_tokens(chunk):
                total += (
                    1
                    if pre_token in self.whole
                    else len(self.tokenizer.model.tokenize(pre_token))
                )
        return total

    def ignores_white_space(self) -> bool:
        """Check whether ASCII whitespace only delimits pre-tokens, so that token counts can be summed per word."""
        words = ["a", "b", "1", "2", ".", ",", "c"]
        return all(
            self._pre_tokens(space.join(["", *words, ""])) == words
            for space in " \t\n\v\f\r"
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self.tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _count_batch_tokens(texts: pa.Array, split, count: WordCache) -> list:
    parts = split(texts)
    token_counts = np.array(count(parts.distinct), np.int64)[parts.codes]
    return [pc.binary_length(texts), count_by_text(parts, token_counts, len(texts))]


def _as_single_parts(texts: pa.Array) -> TextParts:
    return TextParts(texts, np.arange(len(texts)), np.arange(len(texts)))
