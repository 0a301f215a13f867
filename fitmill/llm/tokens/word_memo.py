"""Cache token ids per distinct word, for tokenizers that encode each word of a text independently."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitmill.llm.common.arrays import list_lengths, lengths_to_offsets


class WordTokenCache:
    """A per-worker cache of token ids by word. ``encode_words`` returns a list of token ids for each cache miss.

    The cache stops growing at ``max_bytes``. Frequent words appear early, so the hit rate stays high once it is full.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], max_bytes: int
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        vocabulary: pa.Array,
        word_ids: np.ndarray | pa.Array,
        text_offsets: np.ndarray,
    ) -> pa.ListArray:
        """Return the token ids of each text, given its words as vocabulary indices and its offset in ``word_ids``."""
        tokens_by_word = self._look_up(vocabulary).take(word_ids)
        offsets = lengths_to_offsets(list_lengths(tokens_by_word))[text_offsets]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens_by_word.flatten()
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        cached_ids = self._ids.filter(vocab_indices.is_valid())
        new_words = vocabulary.take(miss_indices)
        new_ids = self._encode_words(
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        if (
            self._words.nbytes + self._ids.nbytes + new_words.nbytes + new_ids.nbytes
            <= self._max_bytes
        ):
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
