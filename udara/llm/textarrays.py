"""Text columns as numpy arrays: hashed words and characters of many texts at once.

Everything works on slices of an Arrow string column that hold about
``SLICE_BYTES`` of text (one longer text is a slice of its own), so memory
follows the slice, not the column. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


class TextSlice(NamedTuple):
    """Neighbouring texts: row of the first, their bytes, and where each begins and the last ends."""

    row: int
    data: np.ndarray
    starts: np.ndarray


def text_slices(texts: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    count = len(texts)
    if not count:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + count + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < count:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield TextSlice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def _byte_codes(breaks: bytes, fold: bool) -> np.ndarray:
    """A random number for each byte, 0 for bytes between words; folding gives A-Z the numbers of a-z."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    codes[list(breaks)] = 0
    return codes


_WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words between white space, A-Z lower-cased.
SPACED = _byte_codes(_WHITE, True)
#: Words between white space as written.
SPACED_CASED = _byte_codes(_WHITE, False)
#: Runs of letters, digits and non-ASCII characters, A-Z lower-cased.
LETTERS = _byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()), True)



class _Powers:
    """Powers of the hash step and of its inverse, made when first needed and left behind when sent to workers."""

    def __init__(self) -> None:
        self.tables = np.ones((2, 1), np.uint64)

    def __reduce__(self):
        return type(self), ()

    def __call__(self, length: int) -> np.ndarray:
        if self.tables.shape[1] < length:
            steps = np.repeat(np.array([[_STEP], [_BACK]]), max(length, SLICE_BYTES + 1), axis=1)
            steps[:, 0] = 1
            self.tables = np.cumprod(steps, axis=1)
        return self.tables[:, :length]


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(part: TextSlice, codes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and for each text the index of its first word (plus the total)."""
    at, weights = _word_starts(part, codes)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(part.starts), np.int64)
    powers, inverses = _powers(len(weights))
    weights *= powers
    return mix(np.add.reduceat(weights, at) * inverses[at]), np.searchsorted(at, part.starts)


def stem_hashes(part: TextSlice, codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the first ``size`` bytes of all words, in the order of ``word_hashes``."""
    at, weights = _word_starts(part, codes)
    total, inside = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for k in range(size):
        code = weights[np.minimum(at + k, len(weights) - 1)] if len(at) else total
        inside &= (code != 0) & (at + k < len(weights))
        total = total * _STEP + np.where(inside, code, np.uint64(0))
    return mix(total + np.uint64(1))


def _word_starts(part: TextSlice, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and the number of each byte."""
    weights = codes[part.data]
    solid = weights != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = part.starts[:-1][part.starts[:-1] < len(solid)]
    begins[firsts] = solid[firsts]
    return np.flatnonzero(begins), weights


def characters(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts as 32-bit numbers, and where each text begins (plus the total)."""
    leads = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    starts = leads[part.starts]
    if len(points) != starts[-1]:  # broken UTF-8: count what each text decodes to
        each = [part.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(part.starts[:-1], part.starts[1:])]
        points = np.frombuffer("".join(each).encode("utf-32-le", "replace"), np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(x) for x in each], dtype=np.int64)])
    return points, starts


def gram_buckets(points: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket (below 2**bits) of the ``size`` characters that begin at each position where they fit."""
    count = max(0, len(points) - size + 1)
    total = np.full(count, size, np.uint32)
    for k in range(size):
        total += points[k:k + count] * _GRAM_STEPS[k]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    return total >> np.uint32(32 - bits)


def span_sums(values: np.ndarray, starts: np.ndarray, short: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sum and count of the values of each text, leaving out its last ``short`` positions."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    lows, highs = starts[:-1], np.maximum(starts[:-1], starts[1:] - short)
    top = len(values)
    return sums[np.minimum(highs, top)] - sums[np.minimum(lows, top)], highs - lows
