"""Whole texts as token ids, by a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapetone.llm.words import Words

# Columns named ``ids`` hold token ids as raw values of this type.
ID_TYPE = np.dtype("<u4")

# Large batches share more words, so fewer are looked up.
ENCODING_BATCH_BYTES = 8 << 20

_REMEMBERED_WORDS = 2_000_000
_WORD_CACHE_BYTES = 96 << 20
_TEXTS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = " Two  words,\tit's\r\n3 lines.\n"


@dataclass(frozen=True)
class Tokenization:
    """A vocabulary file that every executor can read, and the id that ends each document.

    Set ``by_word`` for a tokenizer that drops white space and never merges across it. Each worker
    then encodes a distinct word only once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    @property
    def largest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The flat ids of a batch and the bounds of its texts. A null text is just the end id."""
        encoder = _get_encoder(self.path)
        ids, bounds = encoder.by_word(texts) if self.by_word else encoder.whole(texts)
        ended = np.insert(ids, bounds[1:], self.end_id).astype(ID_TYPE, copy=False)
        return ended, bounds + np.arange(len(bounds))


class _Encoder:
    """A worker's tokenizer, with a bounded memory of the words that it has encoded."""

    def __init__(self, path: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole = self._encoded([_PROBE_TEXT])
        apart = self._encoded(_PROBE_TEXT.split())
        self._separates_words = whole.flatten().equals(apart.flatten())
        self._words, self._ids = pa.array([], pa.string()), self._encoded([])

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self._encoded(texts.fill_null("").to_pylist())
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._separates_words:
            raise ValueError(
                "this tokenizer encodes white space, so it cannot work word by word"
            )
        words = Words.of(texts.cast(pa.string()))
        lists = self._recalled(words.vocabulary).take(words.codes)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[words.bounds]

    def _recalled(self, vocabulary: pa.Array) -> pa.ListArray:
        wanted_as = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        known = np.flatnonzero(wanted_as >= 0)
        slots = np.full(len(vocabulary), -1)
        slots[wanted_as[known]] = known
        new = np.flatnonzero(slots < 0)
        slots[new] = len(self._words) + np.arange(len(new))

        fresh = vocabulary.take(new)
        fresh_ids = self._encoded(fresh.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, fresh])
        self._ids = pa.concat_arrays([self._ids, fresh_ids])
        ids = self._ids.take(slots)
        held = self._words.nbytes + self._ids.nbytes
        if len(self._words) > _REMEMBERED_WORDS or held > _WORD_CACHE_BYTES:
            self._words, self._ids = vocabulary, ids
        return ids

    def _encoded(self, texts: Sequence[str]) -> pa.ListArray:
        parts = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
