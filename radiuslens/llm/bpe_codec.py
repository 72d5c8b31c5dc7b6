"""Encoding texts into the ids of a byte-level BPE vocabulary, and decoding ids into texts.

The distinct words of a batch stand in one flat array of symbols. In each round all words merge
their lowest-ranked pair at once; a pair's rank is found by binary search over the sorted keys of
all pairs, and only pairs next to a merge are looked up again. Words leave the array when nothing
merges any more. Very long words take the queues of :mod:`long_words` instead of rounds.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiuslens.llm.bpe import pretoken_starts
from radiuslens.llm.long_words import LONG_WORD, NO_RANK, every_second, merge_long_words
from radiuslens.llm.ragged import code_points, distinct_slices, gather_runs, run_sums, starts_of, text_chunks, utf8_offsets
from radiuslens.llm.tables import corpus_table

# Ids of words seen before that a worker keeps.
REMEMBERED_IDS = 1_000_000
# Ids that one vectorised step decodes; bounds a task's memory.
CHUNK_IDS = 500_000


class Vocabulary:
    """Pairs as sorted keys with their ranks, and the bytes behind every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids = stored["model"]["vocab"]
        # Bytes are written as printable characters: themselves, or those from 256 on where they have none.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted({*range(256)} - {*printable})
        shown = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in shown.items():
            self.byte_ids[byte] = ids[character]
        added = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.special = {text.encode(): number for text, number in added.items()}
        self.width = max([*ids.values(), *added.values()]) + 1

        spelled = [b""] * self.width
        for token, number in ids.items():
            spelled[number] = bytes(shown[c] for c in token) if token not in added else token.encode()
        for token, number in added.items():
            spelled[number] = token.encode()
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.starts = starts_of(self.sizes)
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, found by binary search; NO_RANK for pairs that never merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def merge_short_words(symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge rounds over all words at once; returns the surviving symbols and each word's number of them."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    rank = np.full(len(symbols), NO_RANK, np.int32)
    look_up = np.arange(len(symbols))
    done = []
    while True:
        rank[look_up] = NO_RANK
        look_up = look_up[look_up < len(symbols) - 1]
        look_up = look_up[owner[look_up] == owner[look_up + 1]]
        rank[look_up] = vocabulary.rank(symbols[look_up], symbols[look_up + 1])

        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(starts, len(owner)))
        lowest = np.minimum.reduceat(rank, starts) if len(starts) else rank
        active = np.repeat(lowest != NO_RANK, sizes)
        done.append((owner[~active], symbols[~active]))
        lowest = np.repeat(lowest, sizes)[active]
        symbols, owner, rank = symbols[active], owner[active], rank[active]
        if not len(symbols):
            break
        at = np.flatnonzero(rank == lowest)
        at = every_second(at, np.diff(at) == 1)
        symbols[at] = vocabulary.merged[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        look_up = np.union1d(moved, np.maximum(moved - 1, 0))
    owner, symbols = (np.concatenate(part) for part in zip(*done))
    return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every word, one after the other, and how many each has."""
    sizes = np.array([len(w) for w in words], np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    long = sizes > LONG_WORD
    of_long = np.repeat(long, sizes)
    counts = np.zeros(len(words), np.int64)
    short_ids, counts[~long] = merge_short_words(symbols[~of_long], sizes[~long], vocabulary)
    if not long.any():
        return short_ids, counts
    long_ids, counts[long] = merge_long_words(symbols[of_long], sizes[long], vocabulary)
    ids = np.zeros(counts.sum(), np.int64)
    of_long = np.repeat(long, counts)
    ids[~of_long], ids[of_long] = short_ids, long_ids
    return ids, counts


class Codec:
    """Encodes and decodes batches of texts; remembers the ids of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        longest_first = sorted((s.decode() for s in vocabulary.special), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self._forget()

    def _forget(self) -> None:
        self.known = {text: i for i, text in enumerate(self.vocabulary.special)}
        self.ids = np.array([*self.vocabulary.special.values()], np.int64)
        self.sizes = np.ones(len(self.ids), np.int64)

    def _places(self, words: list[bytes]) -> np.ndarray:
        """Where the ids of each word are kept, after adding those of new words."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            ids, sizes = merge_words(new, self.vocabulary)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        split = [self.special.split(t or "") if self.special else [t or ""] for t in texts]
        pieces = [(p, i, n % 2 == 1) for i, ps in enumerate(split) for n, p in enumerate(ps) if p]
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        joined = "".join(p for p, _, _ in pieces)
        points = code_points(joined)
        sizes = np.array([len(p) for p, _, _ in pieces])
        piece_starts = starts_of(sizes)
        first = pretoken_starts(points, piece_starts)
        # A special string is one word, whatever characters it has.
        first &= ~np.repeat([special for _, _, special in pieces], sizes)
        first[piece_starts] = True
        first = np.flatnonzero(first)
        words, which = distinct_slices(joined.encode(), utf8_offsets(points)[np.append(first, len(points))])
        place = self._places(words)[which]
        word_sizes = self.sizes[place]
        ids = gather_runs(self.ids, starts_of(self.sizes)[place], word_sizes)
        per_piece = run_sums(word_sizes, np.append(np.searchsorted(first, piece_starts), len(first)))
        counts = np.bincount([i for _, i, _ in pieces], per_piece, len(texts)).astype(np.int64)
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become replacement characters."""
        v = self.vocabulary
        parts = [ids[a : a + CHUNK_IDS] for a in range(0, len(ids), CHUNK_IDS)]
        data = b"".join(gather_runs(v.bytes, v.starts[part], v.sizes[part]).tobytes() for part in parts)
        ends = np.cumsum(run_sums(v.sizes[ids], np.concatenate([[0], np.cumsum(counts)]))).tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)]


def encode_texts(texts: DataFrame, key: str, text: str, vocabulary_path: str) -> DataFrame:
    """Columns ``key`` and ``ids``, the ids of the whole text of every row.

    A NULL or empty text has no ids. Special strings inside a text become their own id; none is
    added. Texts of any length are taken whole, and a long text without blanks takes time in
    proportion to its length. Repeated rows and rows with a NULL key each come back.
    """
    vocabulary = texts.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for a, b in text_chunks(rows):
                ids, counts = codec.encode(rows[a:b])
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], names=[key, "ids"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, key: str, vocabulary_path: str) -> DataFrame:
    """Columns ``key``, ``ids`` and ``text``, the text that the ids of every row spell; NULL ids spell an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            ids = batch.column(1)
            counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            text = codec.decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(text, pa.string())], names=[key, "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids array<int>, text string")


def round_trips(texts: DataFrame, key: str, text: str, vocabulary_path: str) -> DataFrame:
    """What :func:`decode_ids` gives for :func:`encode_texts`, in one pass that holds only a few texts at a time."""
    vocabulary = texts.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for a, b in text_chunks(rows):
                ids, counts = codec.encode(rows[a:b])
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))
                decoded = pa.array(codec.decode(ids, counts), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists, decoded], names=[key, "ids", "text"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, text string")


def document_round_trips(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and the digests of its ids and of the decoded text.

    ``tokenizer_dir`` defaults to the folder in TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trips(corpus_table(spark, tables_dir, "documents"), "doc_id", "text", path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
