"""Hashes of the words of many texts at once, for operators that work on arrays."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random odd factor and a random value per byte, from a fixed seed so that all workers agree.
_random = np.random.default_rng(20_240_229)
FACTOR = np.uint64(_random.integers(1 << 62, 1 << 63) | 1)
VALUES = _random.integers(1, 1 << 63, 256, np.uint64) * ~SPACE
_SHIFT, _SPREAD = np.uint64(31), np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 18


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair; the order matters."""
    x = a * FACTOR + b
    x ^= x >> _SHIFT
    x *= _SPREAD
    return x ^ (x >> _SHIFT)


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, factor)]))


_UP = _powers(FACTOR, 2 * BLOCK)
_DOWN = _powers(np.uint64(pow(int(FACTOR), -1, 1 << 64)), 2 * BLOCK)


def word_hashes(text: bytes, longest: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text (words are parted by ASCII white space).

    With ``longest``, only the first so many bytes of each word count, and whether there are more."""
    out, at = [], 0
    while at < len(text):
        end = at + BLOCK
        if end < len(text):  # cut behind a white space, which is near unless a word is huge
            gaps = np.flatnonzero(SPACE[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - end), end)])
            end = end + int(gaps[0]) + 1 if len(gaps) else len(text)
        raw = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        up, down = (_UP, _DOWN) if len(raw) < len(_UP) else (
            _powers(FACTOR, len(raw) + 1), _powers(np.uint64(pow(int(FACTOR), -1, 1 << 64)), len(raw) + 1))
        inside = np.concatenate([[False], ~SPACE[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sizes = ends - starts
        if longest:
            sizes = np.minimum(sizes, longest + 1)
            ends = np.minimum(ends, starts + longest)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[raw] * up[:len(raw)], dtype=np.uint64)])
        out.append(mix((sums[ends] - sums[starts]) * down[starts], sizes.astype(np.uint64)))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)
