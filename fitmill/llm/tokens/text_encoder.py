"""Batch-encode texts into token ids using the ``tokenizers`` library."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fitmill.llm.common.arrays import group_into_lists, list_lengths
from fitmill.llm.common.words import Words
from fitmill.llm.tokens.vocabularies import read_tokenizer
from fitmill.llm.tokens.word_memo import WordTokenCache

MEMO_BYTES = 48 * 2**20
_WORDS_PER_CALL = 1_000


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Set ``drops_white_space`` if the tokenizer splits on whitespace and discards it. A text's token ids are then
    the concatenation of its words' token ids, so each worker can encode a word once and cache the result.
    """

    def __init__(self, path: str, end_id: int, drops_white_space: bool = False):
        self._definition = read_tokenizer(path).decode()
        self._end_id = end_id
        self._drops_white_space = drops_white_space
        self.id_bits = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        ).bit_length()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._encode_words, MEMO_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. A null text yields only the end id."""
        if self._drops_white_space:
            words = Words(texts)
            id_lists = self._memo.encode(words.vocabulary, words.ids, words.offsets)
        else:
            encodings = (
                self._tokenizer.encode(text or "", add_special_tokens=False)
                for text in texts.to_pylist()
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        lengths = list_lengths(id_lists)
        return (
            np.insert(
                id_lists.flatten().to_numpy().view(np.uint32),
                np.cumsum(lengths),
                self._end_id,
            ),
            lengths + 1,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = [np.zeros(0, np.int32)]
        word_indices = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            word_indices.append(np.array(encoding.word_ids, np.int64) + start)
        return group_into_lists(
            np.concatenate(ids), np.concatenate(word_indices), len(words)
        )
