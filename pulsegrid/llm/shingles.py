"""Word shingles of whole texts as 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. The hash of a word is a
polynomial over its bytes, so all words of a text come from one running sum; a shingle mixes the
hashes of its words in order.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for texts of up to `length` bytes."""
    if len(_powers["up"]) <= length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(2 * length + 1, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    up, down = _power_tables(len(data))
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(word))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of `width` words, sorted; a shorter text is one shingle, no word gives none."""
    words = word_hashes((text or "").encode())
    if len(words) == 0:
        return words
    count, taken = max(1, len(words) - width + 1), min(width, len(words))
    out = np.full(count, taken, dtype=np.uint64)
    for i in range(taken):
        out = mix(out * np.uint64(_BASE) + words[i : i + count])
    return np.unique(out)
