"""SentencePiece encoding of one chunk of a long text, for every possible pair of boundary states.

The *state* of a boundary is the piece that covers the first character after it. Entry ``(s, t)`` of a
chunk's transfer matrix is the score of the pieces from ``s`` up to ``t``, provided that the text from
``s`` through ``t`` encodes to pieces that begin with ``s`` and end with ``t``; otherwise it is ``-inf``.

For a unigram model, the best path through these matrices is the Viterbi segmentation of the whole text. For
a BPE model exactly one path is finite, because a sequence of pieces is the BPE encoding if and only if every
adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fitmill.errors import InputError
from fitmill.llm.common.arrays import binary_array, flat_bytes
from fitmill.llm.tokens.word_memo import WordTokenCache

CHUNK_TYPE = "struct<text: string, start: int, end: int>"
MEMO_BYTES = 8 * 2**20

# A word starts at a space marker that follows a non-marker character.
_WORD_BOUNDARY = re.compile("(?<=[^▁])▁")
_SPACE_MARKER = "▁".encode()


class Chunk(NamedTuple):
    """The character range ``[start, end)`` of ``text``, which is normalized and includes context on both sides."""

    text: str
    start: int
    end: int


class PieceModel:
    """A SentencePiece model. Only the serialized model is pickled; each worker initializes the rest lazily."""

    def __init__(self, model_bytes: bytes):
        self._content = model_bytes
        model = ModelProto.FromString(model_bytes)
        has_user_symbols = any(
            piece.type == piece.USER_DEFINED for piece in model.pieces
        )
        if has_user_symbols or model.trainer_spec.model_type not in (
            TrainerSpec.UNIGRAM,
            TrainerSpec.BPE,
        ):
            raise InputError(
                "Only unigram and BPE models without user-defined symbols can be encoded in chunks"
            )
        self.longest_piece = max(
            len(piece.piece) for piece in model.pieces if piece.type == piece.NORMAL
        )
        self._spells_unknown = model.trainer_spec.byte_fallback

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The unmodified processor, for whole texts."""
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        """A processor with normalization disabled, for substrings of already normalized text."""
        model = ModelProto.FromString(self._content)
        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        return SentencePieceProcessor(model_proto=model.SerializeToString())

    @cached_property
    def _pieces(self) -> dict[str, int]:
        pieces = ModelProto.FromString(self._content).pieces
        return {
            piece.piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type == piece.NORMAL
        }

    @cached_property
    def _lengths_and_scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and scores by id. Byte and unknown pieces count as one out-of-vocabulary character and score 0."""
        vocab_size = self.processor.get_piece_size()
        ids = list(self._pieces.values())
        lengths = np.ones(vocab_size, int)
        scores = np.zeros(vocab_size)
        lengths[ids], scores[ids] = list(map(len, self._pieces)), list(
            map(self.processor.get_score, ids)
        )
        return lengths, scores

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return "▁" in self._pieces and not any(map(_WORD_BOUNDARY.search, self._pieces))

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._segment_each, MEMO_BYTES)

    def segment(self, texts: list[str]) -> pa.ListArray:
        """Encode normalized texts as token ids. If no piece spans two words, each distinct word is segmented once."""
        if not self._keeps_words_apart:
            return self._segment_each(texts)
        content, offsets = flat_bytes(pa.array(texts, pa.large_string()))
        data = np.frombuffer(content, np.uint8)
        markers = np.flatnonzero(
            (data[:-2] == _SPACE_MARKER[0])
            & (data[1:-1] == _SPACE_MARKER[1])
            & (data[2:] == _SPACE_MARKER[2])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        (
            is_boundary[markers],
            is_boundary[markers + len(_SPACE_MARKER)],
            is_boundary[offsets],
        ) = (True, False, True)
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(content, boundaries).dictionary_encode()
        return self._memo.encode(
            words.dictionary, words.indices, np.searchsorted(boundaries, offsets)
        )

    def cut(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalize a text and split it every ``chunk_chars`` characters, ignoring word and piece boundaries."""
        text, chunks = self.processor.normalize(text), []
        for start in range(0, max(len(text), 1), chunk_chars):
            left = max(start - self.longest_piece, 0)
            end = min(start + chunk_chars, len(text))
            chunks.append(
                Chunk(text[left : end + self.longest_piece], start - left, end - left)
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the weights from each of a chunk's entry states to each exit state, up to an additive constant."""
        text, start, end = self._without_interior(chunk)
        entry_states = self._states(text, start)
        exit_states = self._states(text, end)
        lengths, scores = self._lengths_and_scores
        matrix = np.full((len(entry_states), len(exit_states)), -np.inf)
        encodings: dict[str, list[int]] = {}
        for left, right in product(
            {left for left, _ in entry_states}, {right for _, right in exit_states}
        ):
            if (substring := text[left:right]) not in encodings:
                encodings[substring] = self._segmenter.encode(substring)
            if ids := encodings[substring]:
                first = (left, left + lengths[ids[0]])
                last, scored_ids = (
                    ((end, end), ids)
                    if end == len(text)
                    else ((right - lengths[ids[-1]], right), ids[:-1])
                )
                if first in entry_states and last in exit_states:
                    matrix[entry_states.index(first), exit_states.index(last)] = scores[
                        scored_ids
                    ].sum()
        return matrix

    def trace(
        self,
        chunks: Iterable[Chunk],
        entry_states: Iterable[int],
        exit_states: Iterable[int],
    ) -> pa.ListArray:
        """Return each chunk's token ids, from its entry piece (inclusive) to its exit piece (exclusive)."""
        return self.segment(list(map(self._between, chunks, entry_states, exit_states)))

    def _between(self, chunk: Chunk, entry_state: int, exit_state: int) -> str:
        text, start, end = chunk
        left = self._states(text, start)[entry_state][0]
        right = self._states(text, end)[exit_state][0]
        # Without byte fallback, a run of unknown characters is one piece, owned by the chunk where it starts.
        if not self._spells_unknown:
            while (
                0 < left < right
                and text[left - 1] not in self._pieces
                and text[left] not in self._pieces
            ):
                left += 1
        return text[left:right]

    def _segment_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            self._segmenter.encode(texts, num_threads=1), pa.list_(pa.int32())
        )

    def _states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return the spans of pieces that could cover the character at a boundary. End of text has a single state."""
        if boundary == len(text):
            return [(boundary, boundary)]
        return [
            (left, right)
            for left in range(max(boundary - self.longest_piece + 1, 0), boundary + 1)
            for right in range(
                boundary + 1, min(left + self.longest_piece, len(text)) + 1
            )
            if right - left == 1 or text[left:right] in self._pieces
        ]

    def _without_interior(self, chunk: Chunk) -> Chunk:
        """Drop a chunk's interior words if no piece spans two words, since all paths then segment them identically."""
        text, start, end = chunk
        interior = (start + self.longest_piece, max(end - self.longest_piece, 0))
        boundaries = (
            [match.start() for match in _WORD_BOUNDARY.finditer(text, *interior)]
            if self._keeps_words_apart
            else []
        )
        if not boundaries:
            return chunk
        return Chunk(
            text[: boundaries[0]] + text[boundaries[-1] :],
            start,
            end - (boundaries[-1] - boundaries[0]),
        )
