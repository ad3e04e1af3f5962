"""Token ids of whole texts, put together from those of their pieces.

A piece is a stretch of text that a tokenizer handles alike wherever it
stands, such as a word. Each is given to the tokenizer once and found by its
64-bit hash from then on, so the cost of a text hardly depends on the
tokenizer's. The caller says where pieces begin.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from udara.llm.textarrays import TextSlice, mix

SLOT_BITS = 21
#: Remembered ids; beyond that a cache starts anew, which bounds its memory.
MOST_IDS = 1 << 23
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class PieceCache:
    """Ids of known pieces; ``encode`` gives, for a list of pieces, their ids in each of ``lanes`` vocabularies."""

    def __init__(self, encode: Callable[[list[str]], list[list[list[int]]]], lanes: int = 1):
        self.encode, self.lanes = encode, lanes
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.counts = np.zeros((lanes, 1 << SLOT_BITS), np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.up, self.down = _powers(_STEP, 1 << 17), _powers(_BACK, 1 << 17)

    def _hashed(self, part: TextSlice, begins: np.ndarray, skip: np.ndarray) -> np.ndarray:
        codes = _CODES[part.data]
        codes[skip] = 0
        if len(codes) > len(self.up):
            self.up, self.down = _powers(_STEP, len(codes)), _powers(_BACK, len(codes))
        codes *= self.up[:len(codes)]
        return mix(np.add.reduceat(codes, begins) * self.down[begins]) | np.uint64(1)

    def __call__(self, part: TextSlice, begins: np.ndarray, skip: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary, the ids of a slice of texts and where those of each text begin (plus their number).

        ``begins`` holds the positions where pieces begin, in order, with the
        start of every text that isn't empty among them. Bytes at the
        positions ``skip`` belong to no piece; they stand at the ends of
        pieces.
        """
        if not len(begins):
            return [(np.zeros(0, np.uint32), np.zeros(len(part.starts), np.int64))] * self.lanes
        if self.used > MOST_IDS:
            self.hashes[:], self.used = 0, 0
        hashes = self._hashed(part, begins, skip)
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        places, counts = self.places[slots], self.counts[:, slots]
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            places[missing], counts[:, missing] = self._learnt(part, begins, skip, hashes, missing)
        firsts = np.searchsorted(begins, part.starts)
        found = []
        for lane in range(self.lanes):
            ends = np.concatenate([[0], np.cumsum(counts[lane], dtype=np.int64)])
            at = np.arange(ends[-1]) + np.repeat(places - ends[:-1], counts[lane])
            found.append((self.ids[at], ends[firsts]))
            places = places + counts[lane]
        return found

    def _learnt(self, part: TextSlice, begins: np.ndarray, skip: np.ndarray, hashes: np.ndarray, missing: np.ndarray):
        """Encode the pieces that aren't known: places and counts of their ids."""
        keys, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        kept = np.ones(len(part.data) + 1, bool)
        kept[skip] = False
        chosen = missing[first]
        starts, ends = begins[chosen], np.append(begins[1:], len(part.data))[chosen]
        while (skipped := (ends > starts) & ~kept[ends - 1]).any():
            ends = ends - skipped
        data = part.data.tobytes()
        pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        encoded = self.encode(pieces)
        counts = np.array([[len(ids) for ids in lane] for lane in encoded], np.int32)
        flat = np.fromiter(chain.from_iterable(chain.from_iterable(zip(*encoded))), np.uint32)
        if self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (self.used + len(flat)))
        self.ids[self.used:self.used + len(flat)] = flat
        places = (self.used + np.concatenate([[0], np.cumsum(counts.sum(0))[:-1]])).astype(np.int32)
        self.used += len(flat)
        slots = keys >> np.uint64(64 - SLOT_BITS)
        self.hashes[slots], self.places[slots], self.counts[:, slots] = keys, places, counts
        return places[which], counts[:, which]
