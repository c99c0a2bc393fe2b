"""Hashed word shingles of a text, computed on whole arrays of bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

WIDTH = 5
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.random.default_rng(11).integers(1, 2**64, WIDTH + 1, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _cut(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, A-Z read as a-z, and where its words start and end."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[data].view(np.int8), prepend=1, append=1))
    return data, edge[::2], edge[1::2]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    up, down = _powers(1 << max(12, len(data).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    found = [mix((total[end] - total[start]) * down[start])]
    for n in beginnings:
        begin = start[end - start >= n]
        found.append(mix((total[begin + n] - total[begin]) * down[begin] + np.uint64(n)))
    return np.concatenate(found)


def word_hashes(text: str, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    """One hash for each word of the text, A-Z read as a-z; then, for each number of ``beginnings``, one for the
    first so many bytes of each word that has them."""
    return _hashes(*_cut(text), beginnings) if text else np.empty(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of all runs of five words; of a shorter text, one of all its words.

    Their first six bits are the lower, the more letters a run has. Long runs, which few texts share by
    chance, so come first."""
    if not text:
        return np.empty(0, np.uint64)
    data, start, end = _cut(text)
    if not len(start):
        return np.empty(0, np.uint64)
    words, letters = _hashes(data, start, end), np.concatenate([[0], np.cumsum(end - start)])
    width = min(WIDTH, len(words))
    n = len(words) - width + 1
    each = np.full(n, width, np.uint64)
    for k in range(width):
        each += words[k : k + n] * _PLACE[k]
    short = 63 - np.minimum(letters[width:] - letters[:-width], 63).astype(np.uint64)
    return np.unique(mix(each) >> np.uint64(6) | short << np.uint64(58))


def set_key(shingles: np.ndarray) -> int:
    """A number that equal sets share and others do not."""
    return int(mix(np.array([mix(shingles * _PLACE[5]).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])
