"""Ragged numpy arrays: many strings in one flat array, with the places where each starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Characters that one vectorised step handles; bounds a task's memory.
CHUNK_CHARS = 2_000_000


def text_chunks(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; a longer text is a range of its own."""
    first = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > limit:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(texts):
        yield first, len(texts)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def utf8_offsets(points: np.ndarray) -> np.ndarray:
    """The byte at which each code point starts in UTF-8, and the total."""
    size = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    return np.concatenate([[0], np.cumsum(size)])


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs with these lengths starts."""
    return np.cumsum(lengths) - lengths


def distinct_slices(data: bytes, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct slices of ``data`` between neighbouring offsets, and which one each slice is."""
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    return slices.dictionary.to_pylist(), slices.indices.to_numpy()


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``; empty runs give 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` at ``starts``, one after the other."""
    shift = np.repeat(starts - starts_of(lengths), lengths)
    return flat[np.arange(len(shift)) + shift]
