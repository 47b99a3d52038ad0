"""Encode texts as token IDs, packed as little-endian uint32 values."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_SPACING_PROBE = " Two  words,\tit's 42\n\nÉté (x)\r\n"


class CachingEncoder:
    """A tokenizer wrapper that caches token IDs per word and adds no special tokens.

    The cache applies only to tokenizers that drop whitespace, since they encode each word independently. About 90%
    of the words in a corpus are repeats. The cache uses Arrow arrays, which need a fifth of the memory of a dict.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._drops_spacing = self._by_word([_SPACING_PROBE]) == self._whole(
            [_SPACING_PROBE]
        )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        return self._by_word(texts) if self._drops_spacing else self._whole(texts)

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

    def _by_word(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = word_lists.values.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, encoding any cache misses. `words` must be distinct."""
        positions = pc.index_in(self._known["word"], value_set=words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._each(batch.to_pylist())],
            pa.binary(),
        )
        if (
            len(misses)
            and self._known.nbytes + new_words.nbytes + new_ids.nbytes
            <= MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _each(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, "<u4").tobytes()
        offsets = ID_BYTES * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        return [packed_ids[start:end] for start, end in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the encoder for a tokenizer's JSON definition. Each worker reuses it and its cache across tasks."""
    return CachingEncoder(definition)
