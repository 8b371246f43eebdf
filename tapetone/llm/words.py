"""Tokenization of text into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tapetone.llm import arrays


@dataclass(frozen=True)
class Words:
    """A dictionary-encoded batch. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Expensive per-word operations run once on ``vocabulary`` and are looked up through ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize each text in full. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        bounds = arrays.sizes_to_bounds(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum integer or boolean values, one per vocabulary entry, over the words of each text."""
        return arrays.segment_sums(np.asarray(vocab_values)[self.codes], self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index in ``codes`` of each ``width``-word window within a text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``width`` hashes, truncated at the end."""
    combined = values.copy()
    for offset in range(1, min(width, len(values))):
        head = combined[:-offset]
        head *= arrays.GOLDEN_GAMMA
        head ^= head >> np.uint64(29)
        head += values[offset:]
    return combined
