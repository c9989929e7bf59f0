"""A seekable file format for token ids that splits blocks into planes before compression.

The high bits of ids vary far less than the low bits. A plane holds the same byte or bit of every
id in a block, so zstandard can adapt its entropy coding to each plane. Layout (little-endian)::

    chunks       for each block of ids, one zstandard frame per plane, lowest plane first
    chunk index  uint64 file offset of every frame, followed by the end offset of the last frame
    documents    one zstandard frame of (doc_id int64, has_id uint8, n_tokens int64) records
    trailer      see ``_TRAILER_FORMAT``
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"IDPLANE1"
# Chunk index offset, documents offset, ids per block, bits per id, bits per plane, magic bytes.
_TRAILER_FORMAT = "<QQIBB8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Defines how ``id_bits``-wide ids are grouped into blocks and split into byte or bit planes."""

    id_bits: int
    plane_bits: int = 8
    block_ids: int = 65_536

    def __post_init__(self) -> None:
        if (
            not 1 <= self.id_bits <= 31
            or self.plane_bits not in (1, 8)
            or self.block_ids < 1
        ):
            raise ValueError(f"unsupported layout {self}")

    @property
    def planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def split(self, ids: np.ndarray) -> list[bytes]:
        planes = (
            (ids >> (n * self.plane_bits)).astype(np.uint8) for n in range(self.planes)
        )
        return [
            (np.packbits(p & 1) if self.plane_bits == 1 else p).tobytes()
            for p in planes
        ]

    def join(self, planes: Sequence[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype(np.uint32) << (plane_index * self.plane_bits)
        return ids


class PlaneWriter:
    """Appends documents to a stream, buffering less than one block of ids."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int = 3):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, np.int32)
        self._frames = [0]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def append(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        ids = np.concatenate([self._pending, token_ids.flatten().to_numpy()])
        if ids.min(initial=0) < 0 or int(ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(f"an id does not fit {self._layout.id_bits} bits")
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = token_ids.value_lengths().to_numpy()
        self._documents.append(documents)

        block_size = self._layout.block_ids
        aligned_end = len(ids) - len(ids) % block_size
        for start in range(0, aligned_end, block_size):
            self._write_chunk(ids[start : start + block_size])
        self._pending = ids[aligned_end:].copy()

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the indexes, and return the document and token counts."""
        if len(self._pending):
            self._write_chunk(self._pending)
        documents = np.concatenate(self._documents)
        layout = self._layout
        index = np.array(self._frames, "<u8").tobytes()
        offsets = self._frames[-1], self._frames[-1] + len(index)
        layout_fields = layout.block_ids, layout.id_bits, layout.plane_bits
        self._stream.write(index + self._compressor.compress(documents.tobytes()))
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, *offsets, *layout_fields, _MAGIC)
        )
        return len(documents), int(documents["n_tokens"].sum())

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.split(ids):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frames.append(self._frames[-1] + len(frame))


class PlaneReader:
    """Provides random access to token ids. Document n spans ``[starts[n], starts[n + 1])``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(file.size() - struct.calcsize(_TRAILER_FORMAT), 0)
        trailer = self._read(trailer_offset, file.size())
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        index_offset, docs_offset, block_size, id_bits, plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.layout = PlaneLayout(id_bits, plane_bits, block_size)
        self._frames = np.frombuffer(
            self._read(index_offset, docs_offset), "<u8"
        ).tolist()
        records = self._decompressor.decompress(self._read(docs_offset, trailer_offset))
        documents = np.frombuffer(records, _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.starts = np.append(0, documents["n_tokens"].cumsum())

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids in ``[start, end)``, decompressing only the chunks that contain them."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"the file has no ids {start} to {end}")
        block_size = self.layout.block_ids
        chunks = [
            self._chunk(i) for i in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % block_size :][
            : end - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._frames[index * layout.planes : (index + 1) * layout.planes + 1]
        data = self._read(offsets[0], offsets[-1])
        planes = [
            self._decompressor.decompress(data[start - offsets[0] : end - offsets[0]])
            for start, end in pairwise(offsets)
        ]
        num_remaining = int(self.starts[-1]) - index * layout.block_ids
        return layout.join(planes, min(layout.block_ids, num_remaining))

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
