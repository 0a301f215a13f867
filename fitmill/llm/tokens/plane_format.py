"""A token id file format that uses bit or byte planes for better compression, with an index for random access.

The token ids of a file's documents are concatenated and split into fixed-size chunks. Each chunk is
transposed into planes: the least significant bit or byte of every id, then the next, and so on. Each plane is
one zstandard frame with a checksum. All numbers are little-endian. A file contains, in this order:

1. the frames, in chunk order;
2. the chunk index: the compressed size of every frame, as uint32;
3. the document index: for each document an int64 id, a byte that is 1 if the id is null, and a uint32 token count;
4. the trailer: ids per chunk (uint32), bits per id and per plane (a byte each), the number of frames and
   of documents (uint64 each), the CRC-32 of parts 2 and 3 (uint32), and the eight bytes of ``MAGIC``.
"""

from __future__ import annotations

import math
import struct
import zlib
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from fitmill.errors import InputError
from fitmill.llm.common.arrays import lengths_to_offsets

MAGIC = b"IDPLANE1"

_TRAILER = struct.Struct("<IBBQQI8s")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)


@dataclass(frozen=True)
class Layout:
    """Chunk size and plane settings. ``plane_bits`` is 1 for bit planes and 8 for byte planes."""

    chunk_ids: int = 65_536
    id_bits: int = 32
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.chunk_ids < 1
            or not 1 <= self.id_bits <= 32
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(
                f"{self} needs ids in a chunk, 1 to 32 bits per id, and 1 or 8 bits per plane"
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each plane within a token id."""
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        """Transpose a chunk of token ids into planes."""
        parts = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return [
            (np.packbits(part & 1) if self.plane_bits == 1 else part).tobytes()
            for part in parts
        ]

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        """Reconstruct token ids from their planes; the inverse of ``to_planes``."""
        ids = np.zeros(n_ids, np.uint32)
        for shift, plane in zip(self.shifts, planes, strict=True):
            part = np.frombuffer(plane, np.uint8)
            ids |= (
                np.unpackbits(part, count=n_ids) if self.plane_bits == 1 else part
            ).astype(np.uint32) << shift
        return ids


class PlaneWriter:
    """Writes one token file to a stream, buffering less than one chunk of ids between appends."""

    def __init__(self, stream: pa.NativeFile, layout: Layout):
        self.n_tokens = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._held_back = np.zeros(0, np.uint32)
        self._frame_sizes: list[int] = []
        self._documents = bytearray()

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their document ids, concatenated token ids and per-document token counts."""
        if int(ids.max(initial=0)).bit_length() > self._layout.id_bits:
            raise ValueError(
                f"Id {ids.max()} does not fit into {self._layout.id_bits} bits"
            )
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents += np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE).tobytes()
        self.n_tokens, self.n_documents = self.n_tokens + len(
            ids
        ), self.n_documents + len(lengths)
        ids = np.concatenate([self._held_back, ids])
        chunk_size = self._layout.chunk_ids
        *full_chunks, self._held_back = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in full_chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        """Flush any remaining partial chunk, then write the index and the trailer."""
        if len(self._held_back):
            self._write_chunk(self._held_back)
        index = np.array(self._frame_sizes, "<u4").tobytes() + self._documents
        counts = (len(self._frame_sizes), self.n_documents)
        self._stream.write(
            index
            + _TRAILER.pack(*astuple(self._layout), *counts, zlib.crc32(index), MAGIC)
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = [
            self._compressor.compress(plane) for plane in self._layout.to_planes(ids)
        ]
        self._frame_sizes += map(len, frames)
        self._stream.write(b"".join(frames))


class PlaneReader:
    """Reads any range of token ids from an open file. Document ``i`` spans ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _TRAILER.size
        if index_end < 0 or not (
            trailer := file.read_at(_TRAILER.size, index_end)
        ).endswith(MAGIC):
            raise InputError("Not a token file, or one that was cut short")
        *layout, n_frames, n_documents, checksum, _ = _TRAILER.unpack(trailer)
        index_size = 4 * n_frames + _DOCUMENT_DTYPE.itemsize * n_documents
        if (
            index_size > index_end
            or zlib.crc32(index := file.read_at(index_size, index_end - index_size))
            != checksum
        ):
            raise InputError("The index of a token file is damaged")
        documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=4 * n_frames)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.offsets = lengths_to_offsets(documents["n_tokens"])
        self._file, self._layout = file, Layout(*layout)
        self._frame_offsets = lengths_to_offsets(
            np.frombuffer(index, "<u4", n_frames)
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the chunks that contain them."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(
                f"The file has {self.offsets[-1]} ids, not those from {start} to {end}"
            )
        chunk_size = self._layout.chunk_ids
        chunks = map(
            self._read_chunk, range(start // chunk_size, math.ceil(end / chunk_size))
        )
        return np.concatenate([np.zeros(0, np.uint32), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = len(self._layout.shifts)
        chunk_size = self._layout.chunk_ids
        chunk_start, *ends = self._frame_offsets[
            chunk_index * n_planes : (chunk_index + 1) * n_planes + 1
        ]
        content = self._file.read_at(ends[-1] - chunk_start, chunk_start)
        frames = (
            content[start - chunk_start : end - chunk_start]
            for start, end in zip([chunk_start, *ends], ends)
        )
        try:
            planes = list(map(self._decompressor.decompress, frames))
        except zstandard.ZstdError as error:
            raise InputError(
                f"Chunk {chunk_index} of a token file is damaged: {error}"
            ) from error
        return self._layout.from_planes(
            planes, min(chunk_size, self.offsets[-1] - chunk_index * chunk_size)
        )
