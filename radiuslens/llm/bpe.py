"""Token counts under a byte-level BPE vocabulary, computed on ragged numpy arrays.

Texts are cut into pre-tokens by character class. The distinct pre-tokens of a batch are held in one
flat array of symbols; in each round every pre-token merges all places of its own lowest-ranked
pair at once, until none has a pair left. The symbols that survive are the tokens. Very long
pre-tokens are merged through the queues of :mod:`long_words`, so they take time in proportion to their length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from radiuslens.llm.long_words import LONG_WORD, merge_long_words
from radiuslens.llm.ragged import code_points, distinct_slices, run_sums, starts_of, text_chunks, utf8_offsets
from radiuslens.llm.tables import corpus_table

# Token limit of a training sequence.
TOKEN_LIMIT = 512
# Distinct pre-tokens whose counts a worker remembers.
REMEMBERED = 1_000_000

NO_RANK = np.iinfo(np.int32).max
SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that are split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_classes: np.ndarray | None = None


def character_classes() -> np.ndarray:
    """The class of every code point, built once per process."""
    global _classes
    if _classes is None:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
        table[WHITE_SPACE] = SPACE
        _classes = table
    return _classes


def pretoken_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each code point of the texts that start at ``text_starts``.

    A pre-token is a run of letters, of digits or of other signs, with one blank before it if there
    is one; or an apostrophe with a contracted ending; or white space, which leaves its last
    character to what follows.
    """
    n = len(points)
    kind = character_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    change = first[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    blank = points == 32
    space = kind == SPACE
    after_blank = np.zeros(n, bool)
    after_blank[1:] = blank[:-1]
    after_blank &= ~first[:n]
    before_word = np.zeros(n, bool)
    before_word[:-1] = ~space[1:]
    before_word &= ~first[1:]
    start = np.where(space, change | before_word, change & ~after_blank)

    quotes = np.flatnonzero((points == 39) & start)
    bounds = np.flatnonzero(first)
    room = bounds[np.searchsorted(bounds, quotes, "right")] - quotes - 1
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    for ending in CONTRACTIONS:
        hit = room >= len(ending)
        for i, letter in enumerate(ending):
            hit &= padded[quotes + 1 + i] == ord(letter)
        at = quotes[hit]
        start[at + 1] = False
        after = at + 1 + len(ending)
        after = after[after < n]
        start[after] |= kind[after] == LETTER
    return start


class BytePairs:
    """The merges of a byte-level BPE vocabulary as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids = stored["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        # Bytes stand in the vocabulary as printable characters: themselves, or the next free ones from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        self.special = [t["content"] for t in stored.get("added_tokens", [])]
        self.byte_ids = np.array([ids[shown[b]] for b in range(256)], np.int64)
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def merged_lengths(pretokens: list[bytes], pairs: BytePairs) -> np.ndarray:
    """How many symbols of each pre-token survive all merges."""
    left = np.array([len(p) for p in pretokens], np.int64)
    long = left > LONG_WORD
    if long.any():
        symbols = pairs.byte_ids[np.frombuffer(b"".join(p for p, is_long in zip(pretokens, long) if is_long), np.uint8)]
        _, left[long] = merge_long_words(symbols, left[long], pairs)
        left[~long] = merged_lengths([p for p, is_long in zip(pretokens, long) if not is_long], pairs)
        return left
    symbols = pairs.byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)]
    owner = np.repeat(np.arange(len(pretokens)), left)
    while len(symbols) > 1:
        rank = np.full(len(symbols), NO_RANK, np.int32)
        same = np.flatnonzero(owner[:-1] == owner[1:])
        rank[same] = pairs.rank(symbols[same], symbols[same + 1])
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
        at = np.flatnonzero((rank == lowest) & (rank != NO_RANK))
        if not len(at):
            break
        # In a run like "aaaa" neighbouring places overlap: every second one merges.
        run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        symbols[at] = pairs.merged[rank[at]]
        left -= np.bincount(owner[at], minlength=len(left))
        keep = lowest != NO_RANK
        keep[at + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return left


class TokenCounter:
    """Counts tokens of texts; remembers the counts of pre-tokens seen before."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.known = pairs, {}

    def _lengths(self, pretokens: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pretokens if p not in self.known]
        if new:
            self.known.update(zip(new, merged_lengths(new, self.pairs).tolist()))
        return np.fromiter(map(self.known.__getitem__, pretokens), np.int64, len(pretokens))

    def _pieces(self, text: str) -> list[str]:
        """The text between special strings, each of which is one token."""
        pieces = [text]
        for s in self.pairs.special:
            if s in text:
                pieces = [p for piece in pieces for p in piece.split(s)]
        return pieces

    def count(self, texts: list[str | None]) -> np.ndarray:
        split = [self._pieces(t or "") for t in texts]
        pieces = [p for ps in split for p in ps if p]
        tokens = np.array([len(ps) - 1 for ps in split], np.int64)
        if not pieces:
            return tokens
        owner = np.repeat(np.arange(len(texts)), [sum(map(bool, ps)) for ps in split])
        joined = "".join(pieces)
        points = code_points(joined)
        text_starts = starts_of(np.array([len(p) for p in pieces]))
        start = np.flatnonzero(pretoken_starts(points, text_starts))
        names, which = distinct_slices(joined.encode(), utf8_offsets(points)[np.append(start, len(points))])
        bounds = np.append(np.searchsorted(start, text_starts), len(start))
        sums = run_sums(self._lengths(names)[which], bounds)
        return tokens + np.bincount(owner, sums, len(texts)).astype(np.int64)


def count_tokens(texts: DataFrame, key: str, text: str, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    A NULL text is an empty one with no tokens. Special strings inside a text count as their one
    token; none is added. The vocabulary is read here and sent to the executors; its size is fixed.
    """
    pairs = texts.sparkSession.sparkContext.broadcast(BytePairs(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(pairs.value)
        for batch in batches:
            rows = batch.column(1).to_pylist()
            tokens = [counter.count(rows[a:b]) for a, b in text_chunks(rows)]
            n = np.concatenate([np.zeros(0, np.int64), *tokens])
            size = pa.array([len((t or "").encode()) for t in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(n), pa.array(n > limit)], names=[key, "n_bytes", "n_tokens", "over_limit"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizer_dir`` defaults to the folder in TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(corpus_table(spark, tables_dir, "documents"), "doc_id", "text", path)
