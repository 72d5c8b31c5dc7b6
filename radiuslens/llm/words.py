"""Words and word shingles of texts as 64-bit hashes in flat numpy arrays.

Words are what stands between ASCII white space, with A to Z in lower case. All of that is decided
on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
A, B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * A
    x = (x ^ (x >> np.uint64(27))) * B
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for the next call."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and the bounds of each text's words."""
    encoded = [t.encode() for t in texts]
    # A blank after each text ends its last word.
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    ends_at = np.cumsum([len(e) + 1 for e in encoded])
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data)), out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * _powers_of(INVERSE, len(data))[starts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends_at)])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` consecutive words, sorted; fewer words are one shingle."""
    if not len(words):
        return words
    n = min(size, len(words))
    h = words[: len(words) - n + 1].copy()
    for i in range(1, n):
        h = h * np.uint64(BASE) + words[i : len(words) - n + 1 + i]
    return np.unique(mixed(h + np.uint64(n)))
