"""Fingerprints of texts from closed syncmers, compared by anchors at matching positions.

A run of ``LONG`` characters is an anchor if the smallest hash among its runs
of ``SHORT`` characters stands at its edge. That depends on the run alone, so
the same passage gives the same anchors in any text. Texts too short to hold
many have smaller anchors besides, found alike. A fingerprint keeps the anchors
with the smallest hashes, with their positions, in texts of any length.
"""

from __future__ import annotations

import base64

import numpy as np

LONG, SHORT = 24, 8
#: Texts of fewer characters also have anchors of ``SMALL`` characters, by their pairs of characters.
FEW, SMALL = 128, 5
ANCHORS = 64
#: Characters to a unit of position, and how many units apart a shared anchor may lie from the common shift.
UNIT, SPREAD = 64, 4
_ROW = np.dtype([("hash", "<u4"), ("place", "<u4")])


def _whole(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All characters as one anchor; none if there are none."""
    total = len(points)
    for point in points.tolist():
        total = (total * 0x9E3779B1 + point + 1) % (1 << 32)
    return np.zeros(min(1, len(points)), np.int64), np.full(min(1, len(points)), total, np.uint32)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of all anchors; a text in which no run is one is an anchor as a whole, an empty one has none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = [_long_anchors(points)] if len(points) >= LONG else []
    if SMALL <= len(points) < FEW:
        found.append(_small_anchors(points))
    at, values = (np.concatenate(part) for part in zip(*found)) if found else ((), ())
    return (at, values) if len(at) else _whole(points)


def _small_anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of ``SMALL`` characters: their pair of characters with the smallest hash is the first or the last."""
    pairs = (points[:-1] * np.uint32(0x9E3779B1) + points[1:]) * np.uint32(0x85EBCA77)
    pairs ^= pairs >> np.uint32(15)
    runs = np.lib.stride_tricks.sliding_window_view(pairs, SMALL - 1)
    least = runs.min(axis=1)
    at = np.flatnonzero((runs[:, 0] == least) | (runs[:, -1] == least))
    values = np.zeros(len(at), np.uint32)
    for column in runs[at].T:
        values = (values ^ column) * np.uint32(0xC2B2AE3D)
        values ^= values >> np.uint32(16)
    return at, values


def _long_anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = (points + np.uint32(1)) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> np.uint32(15)
    for size in (1, 2, 4):  # runs of 2, 4 and then SHORT characters, each from two halves
        hashes = hashes[:-size] * np.uint32(0x85EBCA77) + hashes[size:]
        hashes ^= hashes >> np.uint32(13)
    count = len(points) - LONG + 1
    least = np.minimum(hashes[:-1], hashes[1:])
    for size in (2, 4, 8):  # smallest of 4, 8 and 16 neighbours
        least = np.minimum(least[:-size], least[size:])
    last = LONG - SHORT
    least = np.minimum(least[:count], hashes[last:last + count])
    at = np.flatnonzero((hashes[:count] == least) | (hashes[last:last + count] == least))
    values = hashes[at] * np.uint32(0xC2B2AE3D) + hashes[at + SHORT]
    values = (values ^ values >> np.uint32(16)) * np.uint32(0x27D4EB2F) + hashes[at + last]
    return at, (values ^ values >> np.uint32(15)) * np.uint32(0x165667B1)


def fingerprint(text: str) -> str:
    """The ``ANCHORS`` distinct anchors with the smallest hashes and where each first occurs, as base64."""
    places, values = anchors(text)
    values, first = np.unique(values, return_index=True)
    rows = np.zeros(min(ANCHORS, len(values)), _ROW)
    rows["hash"] = values[:ANCHORS]
    rows["place"] = places[first[:ANCHORS]] // UNIT
    return base64.b64encode(rows.tobytes()).decode()


def likeness(left: str, right: str) -> float:
    """Estimated share (0 to 1) of two texts that matches in place, from their fingerprints.

    Shared anchors count if they are shifted about as far as most of them.
    Equal fingerprints give 1, an empty one matches only itself.
    """
    if left == right:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), _ROW) for x in (left, right))
    union = np.union1d(a["hash"], b["hash"])[:ANCHORS]
    shared, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    inside = np.isin(shared, union)
    shifts = a["place"][i].astype(np.int64)[inside] - b["place"][j][inside].astype(np.int64)
    if not len(shifts):
        return 0.0
    count = int((np.abs(shifts - np.median(shifts)) <= SPREAD).sum())
    return 2 * count / (len(union) + count)
