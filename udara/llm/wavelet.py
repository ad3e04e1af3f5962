"""Token files that are compressed and still searchable: a wavelet matrix over the token ids.

A file holds one bit-plane for each bit of an id, the highest first. Each
plane is ordered by the planes before it: ids with a 0 there come first, those
with a 1 after them, both in their old order. Counting the ones before a
position therefore leads from plane to plane, which gives the token at a
position, the number of times an id occurs, and where. Planes are cut into
blocks that are compressed apart, so a question reads a few blocks, not the
file.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bits of a plane in one compressed block.
BLOCK = 1 << 16
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
_END = "<6Q8s"
_MAGIC = b"wavelet1"


def write(stream, ids: np.ndarray, documents: pa.RecordBatch) -> None:
    """Write token ids, and the documents (see ``DOCUMENTS``) that they belong to in this order, to a binary stream."""
    planes = int(ids.max(initial=0)).bit_length()
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    count, at, offsets, ones = len(ids), 0, [], []
    for bit in range(planes - 1, -1, -1):
        set_ = (ids & ids.dtype.type(1 << bit)).astype(bool)
        sums = np.add.reduceat(set_, np.arange(0, count, BLOCK), dtype=np.int64)
        ones.append(np.concatenate([[0], np.cumsum(sums)]))
        packed = np.packbits(set_).tobytes()
        own = [at]
        for k in range(0, len(packed), BLOCK // 8):
            block = pa.compress(packed[k:k + BLOCK // 8], codec="zstd", asbytes=True)
            stream.write(block)
            own.append(own[-1] + len(block))
        at = own[-1]
        offsets.append(own)
        ids = np.concatenate([ids[~set_], ids[set_]])
    table = np.array([offsets, ones], "<i8").tobytes()
    listed = documents.serialize().to_pybytes()
    footer = pa.compress(table + listed, codec="zstd", asbytes=True)
    stream.write(footer)
    stream.write(struct.pack(_END, at, len(footer), len(table), len(listed), count, planes, _MAGIC))


class TokenFile:
    """One file read by random access; ``source`` is a pyarrow file with ``size`` and ``read_at``."""

    def __init__(self, source):
        self.source = source
        end = struct.calcsize(_END)
        at, length, table, listed, self.count, self.planes, magic = struct.unpack(
            _END, source.read_at(end, source.size() - end))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        footer = pa.decompress(source.read_at(length, at), table + listed, codec="zstd", asbytes=True)
        self.offsets, self.ones = np.frombuffer(footer[:table], "<i8").reshape(2, self.planes, -1) if table else ([], [])
        self.documents = pa.ipc.read_record_batch(pa.py_buffer(footer[table:]), DOCUMENTS)
        self._bits = lru_cache(256)(self._block)

    def _bytes(self, plane: int, block: int) -> bytes:
        a, b = self.offsets[plane][block:block + 2]
        bits = min(BLOCK, self.count - block * BLOCK)
        return pa.decompress(self.source.read_at(int(b - a), int(a)), -(-bits // 8), codec="zstd", asbytes=True)

    def _block(self, plane: int, block: int) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(self._bytes(plane, block), np.uint8))
        return bits[:self.count - block * BLOCK]

    def _ones(self, plane: int, position: int) -> int:
        """Ones of a plane before a position."""
        block, rest = divmod(position, BLOCK)
        return int(self.ones[plane][block]) + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _place(self, plane: int, bit: int, number: int) -> int:
        """Position of a plane's one (or zero) of a number, from 0."""
        before = self.ones[plane] if bit else np.minimum(np.arange(len(self.ones[plane])) * BLOCK, self.count) - self.ones[plane]
        block = int(np.searchsorted(before, number, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._bits(plane, block) == bit)[number - int(before[block])])

    def token(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.count:
            raise IndexError(position)
        token = 0
        for plane in range(self.planes):
            bit = int(self._bits(plane, position // BLOCK)[position % BLOCK])
            ones = self._ones(plane, position)
            position = self.count - int(self.ones[plane][-1]) + ones if bit else position - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id between two positions stand below the last plane."""
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            ones = self._ones(plane, start), self._ones(plane, end)
            if token >> (self.planes - 1 - plane) & 1:
                start, end = (self.count - int(self.ones[plane][-1]) + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def occurrences(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from position ``start`` up to ``end``."""
        low, high = self._range(token, start, self.count if end is None else end)
        return high - low

    def find(self, token: int, number: int) -> int:
        """Position of an id's occurrence of a number, from 0."""
        low, high = self._range(token, 0, self.count)
        if not 0 <= number < high - low:
            raise IndexError(number)
        position = low + number
        for plane in range(self.planes - 1, -1, -1):
            bit = token >> (self.planes - 1 - plane) & 1
            position = self._place(plane, bit, position - bit * (self.count - int(self.ones[plane][-1])))
        return position

    def ids(self) -> np.ndarray:
        """All ids in their order, as unsigned 32-bit numbers."""
        ids = np.zeros(self.count, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            packed = b"".join(self._bytes(plane, k) for k in range(-(-self.count // BLOCK)))
            set_ = np.unpackbits(np.frombuffer(packed, np.uint8))[:self.count].view(bool)
            zeros = self.count - int(self.ones[plane][-1])
            before = np.empty_like(ids)
            before[~set_] = ids[:zeros]
            before[set_] = ids[zeros:] | ids.dtype.type(1 << self.planes - 1 - plane)
            ids = before
        return ids.astype("<u4")
