"""Ranked search for terms over bit-sliced Bloom signatures.

The index keeps a signature of every document in place of its text. Signatures of documents of
similar size stand side by side as bit slices: slice ``b`` is a bitmap of the documents whose bit
``b`` is set, so the slices of a term, ANDed, show every document that may hold it, and a few more.
Each term is entered once for every level its count reaches, which bounds the count from above.
Summing the weighted bitmaps of a query gives an upper bound of each document's score. Only
documents whose bound reaches the k-th best score found so far are read and scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiuslens.llm.ragged import distinct_slices, starts_of, text_chunks
from radiuslens.llm.tables import corpus_table
from radiuslens.llm.words import mixed
from radiuslens.session import broadcast_if_small, materialize

TOP = 20
# Characters of queries that one pass over the index answers; more queries take more passes.
QUERY_CHARS = 1_000_000
CHUNK_CHARS = 4_000_000
BLOCK_DOCS = 1024
# Cells of the largest matrix that the bounds of one block take.
CELLS = 4_000_000

# A term that occurs n times is entered for every level up to n.
LEVELS = np.array([1, 2, 3, 4, 6, 10, 20, 50])
BITS_PER_ENTRY, HASHES = 32, 10
# Longer signatures are cut to this; a fuller one only lets more documents through to exact scoring.
MAX_BITS = 1 << 22

_byte = np.arange(256)
IN_TERM = (_byte >= 0x80) | np.isin(_byte, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)


def text_terms(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct terms of all texts, which one stands at each place, and the bounds of each text's places.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A to Z in lower case.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    inside = IN_TERM[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    names, which = distinct_slices(LOWER[data[inside]].tobytes(), np.concatenate([[0], np.cumsum(ends - starts)]))
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return names, which, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def term_counts(which: np.ndarray, bounds: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every term that a document holds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pair, count = np.unique(owner * max(n_terms, 1) + which, return_counts=True)
    return pair // max(n_terms, 1), pair % max(n_terms, 1), count


def term_hashes(names: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(names, object), categorize=False) if names else np.zeros(0, np.uint64)


def slice_numbers(hashes: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The slices in which a term of this level is entered, one row a term."""
    first = mixed(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    step = mixed(first) | np.uint64(1)
    return ((first[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)).astype(np.int64)


def signature_blocks(doc: np.ndarray, hashes: np.ndarray, count: np.ndarray, n_docs: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Documents of one block, its number of bits, and its slices; a block holds signatures of one size."""
    levels = np.searchsorted(LEVELS, count, "right")
    entry = np.repeat(np.arange(len(count)), levels)
    level = np.arange(len(entry)) - np.repeat(starts_of(levels), levels)
    doc, hashes = doc[entry], hashes[entry]
    size = np.ceil(np.log2(np.bincount(doc, minlength=n_docs) + 1)).astype(np.int64)
    for s in np.unique(size).tolist():
        bits = min(BITS_PER_ENTRY << s, MAX_BITS)
        same_size = np.flatnonzero(size == s)
        for docs in np.split(same_size, range(BLOCK_DOCS, len(same_size), BLOCK_DOCS)):
            place = np.full(n_docs, -1)
            place[docs] = np.arange(len(docs))
            mine = place[doc] >= 0
            grid = np.zeros((bits, len(docs)), bool)
            grid[slice_numbers(hashes[mine], level[mine], bits), place[doc[mine]][:, None]] = True
            yield docs, bits, np.packbits(grid, axis=1, bitorder="little")


def build_index(documents: DataFrame, key: str, text: str, terms: list[bytes]) -> DataFrame:
    """Signatures of all documents, a block a row: ``keys``, ``lengths`` (terms of each document), ``bits``
    and ``slices``; and how many documents hold each of ``terms`` (``seen``, ``seen_in``)."""
    wanted = documents.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in text_chunks(texts, CHUNK_CHARS):
                names, which, bounds = text_terms(texts[a:b])
                doc, term, count = term_counts(which, bounds, len(names))
                number = np.array([wanted.value.get(n, -1) for n in names], np.int64)[term]
                seen, seen_in = np.unique(number[number >= 0], return_counts=True)
                for docs, bits, slices in signature_blocks(doc, term_hashes(names)[term], count, b - a):
                    yield pa.RecordBatch.from_arrays([
                        pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), keys.take(pa.array(docs + a))),
                        pa.array([np.diff(bounds)[docs]], pa.list_(pa.int64())),
                        pa.array([bits], pa.int32()),
                        pa.array([slices.tobytes()], pa.binary()),
                        pa.array([seen], pa.list_(pa.int64())),
                        pa.array([seen_in], pa.list_(pa.int64())),
                    ], names=["keys", "lengths", "bits", "slices", "seen", "seen_in"])
                    seen, seen_in = seen[:0], seen_in[:0]

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"keys array<{kind}>, lengths array<long>, bits int, slices binary, seen array<long>, seen_in array<long>"
    )


class Queries:
    """Queries as weighted terms, with the corpus figures that their scores need."""

    def __init__(self, texts: list[str | None]):
        names, which, bounds = text_terms(texts)
        self.terms = names
        self.items = [Counter(which[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]

    def weigh(self, documents: int, length: int, held_by: dict[int, int]) -> None:
        """Set the weights from the number of documents, their total length and how many documents hold each term."""
        self.documents, self.length = documents, length
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in held_by.items()}
        self.parts = []
        for item in self.items:
            # Terms that no document holds add nothing.
            held = [(t, n * weight[t]) for t, n in sorted(item.items()) if weight.get(t)]
            self.parts.append((np.array([t for t, _ in held], np.int64), np.array([w for _, w in held], np.int64)))
        self.least = np.ones(len(self.items), np.int64)

    def value(self, count: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
        """What ``count`` occurrences are worth in documents of this length, for each unit of weight."""
        m = 75 + 25 * length * self.documents // self.length
        return 1_000_000_000 * count // (1000 * count + 12 * m)

    def upper_bounds(self, bits: int, slices: bytes, lengths: np.ndarray) -> np.ndarray:
        """For each query and document of a block, a score that the document can't exceed."""
        grid = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        hashes = term_hashes(self.terms)
        flat_terms = np.concatenate([t for t, _ in self.parts])
        flat_weights = np.concatenate([w for _, w in self.parts])
        item = np.repeat(np.arange(len(self.parts)), [len(t) for t, _ in self.parts])
        bounds = np.zeros((len(self.parts), len(lengths)), np.int64)
        worth = np.zeros(len(lengths), np.int64)
        terms = np.unique(flat_terms)
        held = np.full((len(terms), grid.shape[1]), 255, np.uint8)
        for level in range(len(LEVELS)):
            for numbers in slice_numbers(hashes[terms], level, bits).T:
                held &= grid[numbers]
            some = held.any(axis=1)
            terms, held = terms[some], held[some]
            if not len(terms):
                break
            at = np.minimum(np.searchsorted(terms, flat_terms), len(terms) - 1)
            known = terms[at] == flat_terms
            flat_terms, flat_weights, item, at = flat_terms[known], flat_weights[known], item[known], at[known]
            present = np.unpackbits(held, axis=1, count=len(lengths), bitorder="little")
            ceiling = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else lengths
            now = self.value(ceiling, lengths)
            step = max(1, CELLS // len(lengths))
            for a in range(0, len(at), step):
                part = slice(a, a + step)
                starts = np.flatnonzero(np.diff(item[part], prepend=-1))
                sums = np.add.reduceat(present[at[part]] * flat_weights[part, None], starts, axis=0)
                bounds[item[part][starts]] += sums * (now - worth)
            worth = now
        return bounds

    def score(self, item: int, counts: np.ndarray, length: int) -> int:
        """The exact score of a document with these term counts."""
        terms, weights = self.parts[item]
        return int((weights * self.value(counts[terms], length)).sum())


def best_bounds(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(item, key) of the documents with the highest bounds in each task; a task holds ``top`` of each query."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        best = np.zeros((len(q.items), 0), np.int64)
        keys = np.zeros((len(q.items), 0), object)
        kind = None
        for batch in batches:
            kind = batch.schema.field("keys").type.value_type
            for row in batch.to_pylist():
                bounds = np.concatenate([best, q.upper_bounds(row["bits"], row["slices"], np.array(row["lengths"]))], axis=1)
                names = np.empty(len(row["keys"]), object)
                names[:] = row["keys"]
                names = np.concatenate([keys, np.broadcast_to(names, (len(bounds), len(names)))], axis=1)
                kept = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                best, keys = np.take_along_axis(bounds, kept, 1), np.take_along_axis(names, kept, 1)
        if kind is not None:
            item, place = np.nonzero(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), pa.array(best[item, place]), pa.array(keys[item, place], kind)], names=["item", "bound", "key"]
            )

    kind = index.schema["keys"].dataType.elementType.simpleString()
    found = index.select("keys", "lengths", "bits", "slices").mapInArrow(run, f"item int, bound long, key {kind}")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "key"))
    return found.withColumn("place", place).where(F.col("place") <= top).select("item", "key")


def not_excluded(index: DataFrame, queries: Queries) -> DataFrame:
    """(item, key) of all documents whose bound reaches the query's least useful score."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        for batch in batches:
            for i, row in enumerate(batch.select(["lengths", "bits", "slices"]).to_pylist()):
                bounds = q.upper_bounds(row["bits"], row["slices"], np.array(row["lengths"]))
                item, doc = np.nonzero(bounds >= q.least[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), batch["keys"][i].values.take(pa.array(doc))], names=["item", "key"])

    kind = index.schema["keys"].dataType.elementType.simpleString()
    return index.select("keys", "lengths", "bits", "slices").mapInArrow(run, f"item int, key {kind}")


def exact_scores(documents: DataFrame, key: str, text: str, queries: Queries, pairs: DataFrame) -> DataFrame:
    """(item, key, score) of the (item, key) ``pairs``, scored on the whole texts; scores of 0 are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)
    asked = materialize(pairs.groupBy(F.col("key").alias("_key")).agg(F.collect_set("item").alias("_items")))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.join(broadcast_if_small(asked), F.col("key").eqNullSafe(F.col("_key"))).select("key", "text", "_items")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        wanted = {t: i for i, t in enumerate(q.terms)}
        counts = np.zeros(len(q.terms), np.int64)
        for batch in batches:
            texts, items = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            scored = []
            for a, b in text_chunks(texts, CHUNK_CHARS):
                names, which, bounds = text_terms(texts[a:b])
                number = np.array([wanted.get(n, -1) for n in names], np.int64)
                doc, term, count = term_counts(which, bounds, len(names))
                edges = np.searchsorted(doc, np.arange(b - a + 1))
                for i in range(b - a):
                    mine = slice(edges[i], edges[i + 1])
                    here = number[term[mine]]
                    counts[here[here >= 0]] = count[mine][here >= 0]
                    length = int(bounds[i + 1] - bounds[i])
                    scored += [(a + i, item, q.score(item, counts, length)) for item in items[a + i]]
                    counts[here[here >= 0]] = 0
            scored = np.array([s for s in scored if s[2] > 0], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(scored[:, 1], pa.int32()), batch.column(0).take(pa.array(scored[:, 0])), pa.array(scored[:, 2])],
                names=["item", "key", "score"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"item int, key {kind}, score long")


def ranked(scores: DataFrame, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("key").asc_nulls_last()))
    return scores.withColumn("rank", place).where(F.col("rank") <= top)


def search_block(documents: DataFrame, key: str, text: str, texts: list[str | None], top: int) -> DataFrame | None:
    """Columns item (the place in ``texts``), rank, key and score; None when nothing can match."""
    queries = Queries(texts)
    index = materialize(build_index(documents, key, text, queries.terms))
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    some = F.size(F.filter("lengths", lambda n: n > 0))
    corpus = index.agg(F.sum(some).alias("documents"), F.sum(size).alias("length")).first()
    held = index.select(F.explode(F.arrays_zip("seen", "seen_in")).alias("s")).groupBy("s.seen").agg(F.sum("s.seen_in").alias("n")).collect()
    queries.weigh(corpus["documents"] or 0, corpus["length"] or 0, {r["seen"]: r["n"] for r in held})
    if not held or not any(len(terms) for terms, _ in queries.parts):
        return None
    first = exact_scores(documents, key, text, queries, best_bounds(index, queries, top))
    for row in ranked(first, top).where(F.col("rank") == top).collect():
        queries.least[row["item"]] = row["score"]
    return ranked(exact_scores(documents, key, text, queries, not_excluded(index, queries)), top)


def search(documents: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every query: ``query_key``, rank (from 1), ``key`` and score (above 0).

    Equal scores go by ascending key, a NULL key last. Documents and queries without terms (NULL, empty,
    signs only) match nothing. Repeated documents are ranked each; a query row that repeats another in
    key and text is answered once, and a key with several texts gets a ranking for each. Queries are
    answered in blocks of bounded size, each in a few passes over all documents.
    """
    asked = queries.select(F.col(query_key).alias("q"), F.col(query_text).alias("t")).distinct()
    asked = materialize(asked.where(F.col("t").isNotNull()))
    blocks = math.ceil((asked.agg(F.sum(F.length("t"))).first()[0] or 0) / QUERY_CHARS)
    kind, query_kind = documents.schema[key].dataType, queries.schema[query_key].dataType
    spark = documents.sparkSession
    results = [spark.createDataFrame([], f"q {query_kind.simpleString()}, rank int, key {kind.simpleString()}, score long")]
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("q", "t"), F.lit(blocks)) == block).collect()
        found = search_block(documents, key, text, [r["t"] for r in rows], top) if rows else None
        if found is not None:
            names = spark.createDataFrame([(i, r["q"]) for i, r in enumerate(rows)], f"item int, q {query_kind.simpleString()}")
            results.append(found.join(F.broadcast(names), "item").select("q", "rank", "key", "score"))
    return reduce(DataFrame.unionByName, results).select(F.col("q").alias(query_key), "rank", F.col("key").alias(key), "score")


def passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark passage, the 20 documents that match its terms best."""
    documents = corpus_table(spark, tables_dir, "documents")
    return search(documents, "doc_id", "text", corpus_table(spark, tables_dir, "benchmark"), "item_id", "text")
