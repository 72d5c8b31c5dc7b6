"""Byte-pair merges of very long words, such as a megabyte of base64 without a blank.

Rescanning such a word for every merge takes time that grows with its square. Here the places of
each pair wait in a queue of their rank, so a merge touches only the pairs next to it.
"""

from __future__ import annotations

import heapq
from typing import Protocol

import numpy as np

# Words of more bytes than this are merged through queues.
LONG_WORD = 512
NO_RANK = np.iinfo(np.int32).max


class PairTable(Protocol):
    """Ranks of symbol pairs; ``width`` is above every symbol."""

    width: int
    merged: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray: ...


def every_second(at: np.ndarray, touches_next: np.ndarray) -> np.ndarray:
    """Places that can merge at once: in a run of touching places, every second one from its start."""
    run = np.flatnonzero(np.concatenate([[True], ~touches_next]))
    return at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]


def merge_long_words(symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to the words that stand one after the other in ``symbols``.

    Returns the surviving symbols and how many each word has. A merge can only create pairs of a
    higher rank, so taking ranks in order treats every word as if it were alone.
    """
    # An end sign, which pairs with nothing, stands before every word and after the last.
    end = pairs.width
    first = np.cumsum(lengths) - lengths
    text = np.append(np.insert(symbols, first, end), end)
    owner = np.append(np.insert(np.repeat(np.arange(len(lengths)), lengths), first, -1), -1)
    following = np.arange(1, len(text) + 1)
    before = np.arange(-1, len(text) - 1)
    rank = np.full(len(text), NO_RANK, np.int32)
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def rank_again(at: np.ndarray) -> None:
        left, right = text[at], text[following[at]]
        rank[at] = np.where((left == end) | (right == end), NO_RANK, pairs.rank(left, right))
        at = at[rank[at] != NO_RANK]
        if not len(at):
            return
        at = at[np.argsort(rank[at], kind="stable")]
        found = rank[at]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            key = int(found[a])
            if key not in waiting:
                waiting[key] = []
                heapq.heappush(ranks, key)
            waiting[key].append(at[a:b])

    rank_again(np.arange(len(text) - 1))
    while ranks:
        lowest = heapq.heappop(ranks)
        at = np.unique(np.concatenate(waiting.pop(lowest)))
        at = at[rank[at] == lowest]
        if not len(at):
            continue
        at = every_second(at, following[at[:-1]] == at[1:])
        gone = following[at]
        after = following[gone]
        text[at] = pairs.merged[lowest]
        following[at], before[after] = after, at
        rank[gone] = NO_RANK
        owner[gone] = -1
        rank_again(np.concatenate([at, before[at]]))
    kept = owner >= 0
    return text[kept], np.bincount(owner[kept], minlength=len(lengths))
