"""Encoding and decoding with a SentencePiece vocabulary by the best-scored segmentation.

The pieces stand in a double-array trie. A Viterbi search over it, run for all distinct words of a
batch at once, finds the segmentation with the highest sum of log scores; characters without a
piece fall back to byte pieces. Words of hundreds of characters are searched one by one, in time that
grows with their length. Blanks are encoded as the white-space marker and come back on
decoding, so decoding gives the exact text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from radiuslens.llm.ragged import code_points, distinct_slices, gather_runs, run_sums, starts_of, text_chunks, utf8_offsets
from radiuslens.llm.tables import corpus_table

MARKER = 0x2581
# How much worse than the worst piece a character is that has none.
UNKNOWN_PENALTY = 10.0
# Words of more characters than this are segmented one by one: few words are so long, and steps over
# arrays of few words cost more than a plain loop.
LONG_WORD = 256


class DoubleArrayTrie:
    """Pieces as paths of character codes: the child of ``node`` by ``code`` is ``base[node] + code``
    if ``check`` there names ``node``."""

    def __init__(self, pieces: dict[tuple[int, ...], int], codes: int):
        children: dict[tuple[int, ...], list[int]] = {(): []}
        for piece in sorted(pieces):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in children:
                    children[piece[:n]] = []
                    children[piece[: n - 1]].append(piece[n - 1])
        size = 4 * len(children) + 2 * codes
        self.base, self.check, self.piece = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        taken = bytearray(size)
        taken[0] = 1
        free = 1
        # Widest nodes first: the narrow ones fill the gaps that they leave.
        place = {(): 0}
        for path in sorted(children, key=len):
            node, below = place[path], children[path]
            self.piece[node] = pieces.get(path, -1)
            if not below:
                continue
            while taken[free]:
                free += 1
            base = max(0, free - below[0])
            while any(taken[base + c] for c in below):
                base += 1
            self.base[node] = base
            for c in below:
                taken[base + c] = 1
                self.check[base + c] = node
                place[(*path, c)] = base + c


class PieceModel:
    """The pieces of a SentencePiece file with log scores.

    A file of the BPE kind stores minus the rank of a piece's merge in place of a log probability.
    By Zipf's law a piece of rank r has a probability near 1 / (r H), H the harmonic number of the
    vocabulary's size, so its log score is -log(r) - log(H).
    """

    def __init__(self, path: str, ranked: bool = True):
        stored = SentencePieceProcessor(model_file=path)
        n = stored.get_piece_size()
        self.text = [stored.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([stored.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        scores = np.array([stored.get_score(i) for i in range(n)])
        self.scores = -np.log(np.maximum(1, -scores)) - np.log(np.log(n) + 0.5772) if ranked else scores
        plain = [i for i in range(n) if not (stored.is_byte(i) or stored.is_control(i) or stored.is_unknown(i) or stored.is_unused(i))]
        if any(chr(MARKER) in self.text[i].lstrip(chr(MARKER)) for i in plain):
            raise ValueError("a piece goes on after the end of a word")
        letters = sorted({c for i in plain for c in self.text[i]})
        # Code 0 stands for characters that are in no piece.
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.trie = DoubleArrayTrie({tuple(self.codes[ord(c)] for c in self.text[i]): i for i in plain}, len(letters) + 1)
        self.unknown = self.scores[plain].min() - UNKNOWN_PENALTY
        self.longest = max(len(self.text[i]) for i in plain)
        as_bytes = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        out = [as_bytes.get(i, self.text[i].replace(chr(MARKER), " ").encode()) for i in range(n)]
        self.out_bytes = np.frombuffer(b"".join(out), np.uint8)
        self.out_lengths = np.array([len(b) for b in out], np.int64)
        self.out_starts = starts_of(self.out_lengths)
        self._lists: tuple[list, ...] | None = None

    def lists(self) -> tuple[list, ...]:
        """The trie's base, check and pieces, and the scores, as lists, which plain loops read faster."""
        if self._lists is None:
            self._lists = tuple(a.tolist() for a in (self.trie.base, self.trie.check, self.trie.piece, self.scores))
        return self._lists


def segment(points: np.ndarray, lengths: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Best piece and its length for every place at which a piece ends, for all words in step.

    ``points`` holds the words one after the other. The result has one slot per character: the id of
    the piece that ends there on the best path (-1: no piece, one character) and its length.
    """
    trie, codes = model.trie, model.codes[points]
    # A marker in the text itself would come back as a blank; as bytes it keeps its identity.
    starts = starts_of(lengths)
    total = len(points)
    best = np.full(total + len(lengths), -np.inf)
    shift = np.arange(len(lengths))
    best[starts + shift] = 0.0
    piece, size = np.full(total, -1, np.int64), np.ones(total, np.int64)
    order = np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    for s in range(int(lengths.max(initial=0))):
        words = order[: longer[s]]
        at, slot = starts[words] + s, starts[words] + s + shift[words]
        score = best[slot]
        end = (starts + lengths)[words]
        node = np.zeros(len(words), np.int64)
        single = np.zeros(len(words), bool)
        live = np.arange(len(words))
        for d in range(model.longest):
            code = codes[at[live] + d]
            below = trie.base[node[live]] + code
            ok = (code > 0) & (trie.check[below] == node[live])
            live, below = live[ok], below[ok]
            node[live] = below
            found = trie.piece[below]
            hit = live[found >= 0]
            ids = found[found >= 0]
            if d == 0:
                single[hit] = True
            to = score[hit] + model.scores[ids]
            better = to > best[slot[hit] + d + 1]
            hit, ids = hit[better], ids[better]
            best[slot[hit] + d + 1] = to[better]
            piece[at[hit] + d], size[at[hit] + d] = ids, d + 1
            live = live[at[live] + d + 1 < end[live]]
            if not len(live):
                break
        lone = np.flatnonzero(~single)
        to = score[lone] + model.unknown
        lone, to = lone[to > best[slot[lone] + 1]], to[to > best[slot[lone] + 1]]
        best[slot[lone] + 1] = to
        piece[at[lone]], size[at[lone]] = -1, 1
    return piece, size


def segment_long(codes: list[int], model: PieceModel) -> tuple[list[int], list[int]]:
    """What :func:`segment` finds for one word, given by its character codes."""
    base, check, pieces, scores = model.lists()
    n, unknown = len(codes), model.unknown
    best = [0.0] + [-math.inf] * n
    piece, size = [-1] * n, [1] * n
    for s in range(n):
        score, node, single = best[s], 0, False
        for end in range(s, n):
            code = codes[end]
            below = base[node] + code
            if not code or check[below] != node:
                break
            node, found = below, pieces[below]
            if found >= 0:
                single |= end == s
                to = score + scores[found]
                if to > best[end + 1]:
                    best[end + 1], piece[end], size[end] = to, found, end + 1 - s
        if not single and score + unknown > best[s + 1]:
            best[s + 1], piece[s], size[s] = score + unknown, -1, 1
    return piece, size


def encode_words(words: list[bytes], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, one word after the other, and how many each word has."""
    joined = b"".join(words).decode()
    points = code_points(joined)
    lengths = np.array([len(w.decode()) for w in words], np.int64)
    # Blanks become markers; markers in the text become a code that no piece has.
    marked = np.where(points == 32, MARKER, np.where(points == MARKER, 0, points))
    starts = starts_of(lengths)
    piece, size = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    on_path = np.zeros(len(points), bool)
    long = lengths > LONG_WORD
    short = np.repeat(~long, lengths)
    piece[short], size[short] = segment(marked[short], lengths[~long], model)
    for a, n in zip(starts[long].tolist(), lengths[long].tolist()):
        found, sizes = segment_long(model.codes[marked[a : a + n]].tolist(), model)
        piece[a : a + n] = found
        end, path = n - 1, []
        while end >= 0:
            path.append(a + end)
            end -= sizes[end]
        on_path[path] = True
    at, word_start = (starts + lengths - 1)[~long], starts[~long]
    while len(at):
        on_path[at] = True
        at = at - size[at]
        inside = at >= word_start
        at, word_start = at[inside], word_start[inside]
    ends = np.flatnonzero(on_path)
    ids = piece[ends]
    # Characters without a piece give one byte piece per UTF-8 byte.
    offsets = utf8_offsets(points)
    width = np.where(ids < 0, offsets[ends + 1] - offsets[ends], 1)
    out = np.repeat(ids, width)
    data = np.frombuffer(joined.encode(), np.uint8)
    lone = ends[ids < 0]
    out[out < 0] = model.byte_ids[gather_runs(data, offsets[lone], offsets[lone + 1] - offsets[lone])]
    per_word = run_sums(width, np.append(np.searchsorted(ends, starts), len(ends)))
    return out, per_word


def encode_texts(texts: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one text after the other, and how many each text has.

    A text that isn't empty gets one blank in front, as the vocabulary expects of a word.
    """
    padded = [" " + t if t else "" for t in texts]
    joined = "".join(padded)
    if not joined:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    points = code_points(joined)
    bounds = np.append(starts_of(np.array([len(p) for p in padded], np.int64)), len(points))
    blank = points == 32
    start = blank.copy()
    start[1:] &= ~blank[:-1]
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(start)
    words, which = distinct_slices(joined.encode(), utf8_offsets(points)[np.append(start, len(points))])
    ids, per_word = encode_words(words, model)
    out = gather_runs(ids, starts_of(per_word)[which], per_word[which])
    return out, run_sums(per_word[which], np.append(np.searchsorted(start, bounds[:-1]), len(start)))


def decode_ids(ids: np.ndarray, per_text: np.ndarray, model: PieceModel) -> list[str]:
    """The texts that were encoded: bytes joined, markers as blanks, without the blank in front."""
    lengths = model.out_lengths[ids]
    data = gather_runs(model.out_bytes, model.out_starts[ids], lengths).tobytes()
    ends = np.cumsum(run_sums(lengths, np.concatenate([[0], np.cumsum(per_text)]))).tolist()
    return [data[a + (b > a) : b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]


def encode_documents(texts: DataFrame, key: str, text: str, model_path: str) -> DataFrame:
    """Piece ids of every text with their number, the number of byte pieces, and whether decoding
    the ids gives the text again.

    A NULL text is an empty one and has no pieces. The vocabulary is read here and sent to the
    executors; its size is fixed.
    """
    shared = texts.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        is_byte = np.isin(np.arange(len(model.text)), model.byte_ids)
        for batch in batches:
            rows = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_chunks(rows):
                ids, n = encode_texts(rows[a:b], model)
                bounds = np.concatenate([[0], np.cumsum(n)])
                same = [x == y for x, y in zip(decode_ids(ids, n, model), rows[a:b])]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                columns = [batch.column(0).slice(a, b - a), pa.array(n), pa.array(run_sums(is_byte[ids].astype(np.int64), bounds)), pa.array(same, pa.bool_()), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_pieces", "n_byte_pieces", "round_trip", "piece_ids"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_pieces long, n_byte_pieces long, round_trip boolean, piece_ids array<int>")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded; ``tokenizer_dir`` defaults to the folder in TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(corpus_table(spark, tables_dir, "documents"), "doc_id", "text", path)
