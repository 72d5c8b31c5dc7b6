"""Exact join of documents whose sets of word shingles are alike.

The universe of shingle hashes is cut into segments, more of them the larger the sets. Two sets
above the threshold differ in at most H shingles, so of any H + 1 segments one is the same in both:
documents that share the hash of a segment's subset are candidates, and no pair is missed.

Which segments a document lists is decided by cost. Subsets with few rare shingles would meet those
of many unrelated texts, so a document lists its first H + 1 *selective* subsets; equal subsets are
equally selective, so the guarantee holds. A document without so many also lists wider segments
with their one-deletion neighbourhoods: (H + 1) / 2 of these do, as one of them differs in at most
one shingle. The number of segments for a size band is the one with the fewest expected entries.

Candidates that hang together form families. Within a family, sets are compared exactly, block by
block, and only as many links are kept as connect the linked documents. Documents already known to
be connected are not compared again, so a large group of copies costs about as much as its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiuslens.llm.components import connected_components, smallest_reachable
from radiuslens.llm.ragged import text_chunks
from radiuslens.llm.tables import corpus_table
from radiuslens.llm.words import BASE, mixed, shingles, word_hashes
from radiuslens.session import broadcast_ids, broadcast_if_small, materialize

# Documents sampled to learn which shingles are common, and in how many of them a common one is.
# This changes only how many candidates there are, never which documents are linked.
SAMPLE_ROWS = 4096
COMMON_IN = 4
# Shingles and documents that one block of a family holds.
BLOCK_SHINGLES = 400_000
BLOCK_ROWS = 1024
# The pilots that all blocks of a family are compared with are this part of a block.
BLOCKS_PER_PILOTS = 8

# Characters hashed in one step.
STEP_CHARS = 500_000

SEED = np.uint64(BASE)


@dataclass(frozen=True)
class Likeness:
    """Documents link when 100 |A and B| >= percent |A or B| for their sets of shingles."""

    words: int = 5
    percent: int = 80

    def most_apart(self, size: int) -> int:
        """The most shingles by which a linked pair can differ if one of its sets has ``size``."""
        return size * (100 - self.percent) // self.percent

    def band_of(self, size: int) -> int:
        return int(math.log(size) / self.step + 1e-9)

    @property
    def step(self) -> float:
        """Bands are wide enough that a set and its partners lie in two neighbouring ones."""
        return 2 * math.log(100 / self.percent)

    def bands(self, size: int) -> range:
        """The bands in which a larger partner, or the document as the larger one, may lie."""
        return range(self.band_of(size), self.band_of(size * 100 // self.percent) + 1)


def _at_least(mean: float, least: int) -> float:
    """Poisson probability of ``least`` or more."""
    return 1 - sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(least))


@lru_cache(maxsize=None)
def allocation(rule: Likeness, band: int) -> tuple[int, int, int]:
    """(segments, rare shingles that make a subset selective, wide segments) for a size band.

    The expected entries of a typical document are compared over the choices: H + 1 subsets, and
    the deletions times the chance that too few subsets are selective. Less selective subsets bring
    more false candidates, which the weight stands for.
    """
    top = max(1, math.ceil(math.exp((band + 1) * rule.step)))
    size = max(1, int(top / math.exp(rule.step / 2)))
    need = rule.most_apart(size) + 1
    wide = (rule.most_apart(top) + 2) // 2
    best = None
    for least in range(1, 6):
        for tenths in range(10, 100, 5):
            segments = max(1, round(10 * top / tenths))
            chance = _at_least(size / segments, least)
            spread = math.sqrt(segments * chance * (1 - chance)) + 1e-9
            short = 0.5 * math.erfc((segments * chance - need) / spread / math.sqrt(2))
            cost = (need + short * (size + wide)) * (1 + 4.0 ** (1 - least))
            if best is None or cost < best[0]:
                best = (cost, segments, least, wide)
    return best[1:]


def _subsets(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-empty segments of a sorted set: their numbers, where they start, and sums of their hashes."""
    number = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    return number[starts], starts, np.add.reduceat(mixed(hashes + SEED), starts)


def signatures(hashes: np.ndarray, rule: Likeness, common: np.ndarray) -> np.ndarray:
    """The entries under which a set is listed. Linked, unequal or equal sets share at least one."""
    size = len(hashes)
    if not size:
        return np.zeros(0, np.uint64)
    apart = rule.most_apart(size)
    if not apart:
        return mixed(np.array([mixed(hashes).sum()], np.uint64))
    rare = np.ones(size, np.int64)
    if len(common):
        rare = (common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes).astype(np.int64)
    out = []
    for band in rule.bands(size):
        segments, least, wide = allocation(rule, band)
        tag = np.uint64((4 * band + 1) * BASE % 2**64)
        number, starts, sums = _subsets(hashes, segments)
        selective = np.flatnonzero(np.add.reduceat(rare, starts) >= least)[: apart + 1]
        out.append(mixed(sums[selective] + mixed(number[selective] + tag)))
        if len(selective) <= apart:
            number, starts, sums = _subsets(hashes, wide)
            seed = mixed(number + tag + np.uint64(1))
            out.append(mixed(sums + seed))
            of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, size)))
            out.append(mixed(sums[of] - mixed(hashes + SEED) + seed[of]))
            if len(starts) < wide:
                # An empty segment is the neighbour of a segment with one shingle.
                empty = np.setdiff1d(np.arange(wide, dtype=np.uint64), number)
                out.append(mixed(mixed(empty + tag + np.uint64(1))))
    return np.unique(np.concatenate(out))


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, set) of every text of the batch's second column."""
    texts = [t or "" for t in batch.column(1).to_pylist()]
    for a, b in text_chunks(texts, STEP_CHARS):
        hashes, bounds = word_hashes(texts[a:b])
        for i in range(b - a):
            yield a + i, shingles(hashes[bounds[i] : bounds[i + 1]], words)


def set_sizes(texts: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(key, n_shingles) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(s) for _, s in _sets(batch, words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=[key, "n_shingles"])

    return texts.select(key, text).mapInArrow(run, f"`{key}` {texts.schema[key].dataType.simpleString()}, n_shingles long")


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Shingles that several of the sampled documents hold; at most SAMPLE_ROWS / COMMON_IN times the
    mean set size of them."""
    share = SAMPLE_ROWS / max(1, texts.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, s in _sets(batch, words):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], names=["h"])

    sample = texts.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = sample.mapInArrow(run, "h long").groupBy("h").count().where(F.col("count") >= COMMON_IN).select("h")
    return np.sort(rows.toPandas()["h"].to_numpy(np.int64).view(np.uint64))


def _candidates(texts: DataFrame, rule: Likeness) -> DataFrame:
    """Links (a, b) between each document and the first one listed under the same signature."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts, rule.words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, owners, found, held = batch.column(0).to_numpy(), [], [], 0
            for row, s in _sets(batch, rule.words):
                marks = signatures(s, rule, common.value)
                owners.append(np.full(len(marks), nodes[row]))
                found.append(marks)
                held += len(marks)
                if held > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], names=["mark", "node"])
                    owners, found, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], names=["mark", "node"])

    listed = texts.mapInArrow(run, "mark long, node long")
    first = F.expr("min(node) OVER (PARTITION BY mark)")
    return listed.select("node", first.alias("first")).where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def linked_groups(sets: list[np.ndarray], nodes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest node that it reaches by links between the given sets.

    Intersection sizes of all pairs are products of presence matrices, taken over slices of the
    shingles that at least two sets hold.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    flat = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n, n), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        present = np.zeros((n, width), np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        both += present @ present.T
    size = np.array([len(s) for s in sets], np.int64)
    common = both.astype(np.int64)
    links = (100 * common >= percent * (size[:, None] + size - common)) & (common > 0)
    links |= nodes[:, None] == nodes
    return smallest_reachable(links, nodes)


def _blocks(size: Column, rows: Column) -> Column:
    return F.ceil(F.greatest(size / BLOCK_SHINGLES, rows / BLOCK_ROWS)).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _compared(placed: DataFrame, percent: int) -> DataFrame:
    """Links (family, a, b) that connect the linked sets of each (family, at) group of ``placed``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        root = linked_groups([np.frombuffer(s, np.uint64) for s in group["shingles"]], nodes, percent)
        return pd.DataFrame({"family": group["family"], "a": nodes, "b": root})[nodes != root]

    # Dealt by both keys: by the family alone, all its groups would meet in one task.
    groups = placed.select("node", "family", "shingles", "at").repartition("family", "at").groupBy("family", "at")
    return groups.applyInPandas(compare, "family long, a long, b long")


def _verified(texts: DataFrame, families: DataFrame, rule: Likeness) -> DataFrame:
    """Links (a, b) that connect exactly the linked documents of each family.

    A family is cut into blocks. First each block is compared within itself and with a few pilots,
    which are the same for all blocks of a family and tie their copies together. Documents that are
    then connected need no further comparison, so only those outside the family's largest group
    meet the other blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, s in _sets(batch, rule.words):
                columns = [batch.column(0).slice(row, 1), batch.column(2).slice(row, 1), pa.array([len(s)], pa.int64()), pa.array([s.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "family", "size", "shingles"])

    members = texts.join(broadcast_ids(families), "node").select("node", "text", "family")
    sets = materialize(members.mapInArrow(run, "node long, family long, size long, shingles binary"))
    blocks = F.greatest(_blocks(F.sum("size"), F.count("*")), F.lit(1))
    cut = materialize(sets.groupBy("family").agg(blocks.alias("blocks")).where("blocks > 1"))
    placed = sets.join(broadcast_if_small(cut), "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    pilot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * BLOCKS_PER_PILOTS) == 0)
    at = F.when(pilot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block_of(F.col("blocks"))))
    near = materialize(_compared(placed.withColumn("at", F.explode(at)), rule.percent))
    wide = cut.select("family")
    if wide.isEmpty():
        return near.select("a", "b")

    wide = broadcast_if_small(wide)
    groups = connected_components(near.join(wide, "family", "left_semi").select("a", "b"))
    grouped = (
        sets.join(wide, "family", "left_semi")
        .join(broadcast_ids(groups), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    largest = (
        grouped.groupBy("family", "component")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .groupBy("family")
        .agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("all"))
        .select(
            "family",
            F.col("main.component").alias("main"),
            _blocks(F.col("all") - F.col("main.size"), F.col("n") - F.col("main.n")).alias("outside"),
            _blocks(F.col("main.size"), F.col("main.n")).alias("inside"),
        )
        .where("outside > 0")
    )
    # Blocks outside the largest group come first; they meet all blocks, those inside meet only them.
    is_main = F.col("component") == F.col("main")
    mine = F.when(is_main, F.col("outside") + _block_of(F.col("inside"))).otherwise(_block_of(F.col("outside")))
    met = F.sequence(F.lit(0), F.when(is_main, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1)
    pairs = F.transform(met, lambda i: F.struct(F.least(i, mine).alias("x"), F.greatest(i, mine).alias("y")))
    rest = _compared(grouped.join(broadcast_if_small(largest), "family").withColumn("at", F.explode(pairs)), rule.percent)
    return near.unionByName(rest).select("a", "b")


def _without_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """The (node, text) rows that are not among the (node, content) ``copies``."""
    known = copies.select(F.xxhash64("node", "content").alias("copy"))
    return rows.withColumn("copy", F.xxhash64("node", F.md5("text"))).join(broadcast_ids(known), "copy", "left_anti").select("node", "text")


def near_duplicates(texts: DataFrame, key: str, text: str, rule: Likeness = Likeness()) -> DataFrame:
    """(node, component) of every document that is linked with another; ``key`` must be a long.

    A component is named by its smallest key. A document with fewer words than a shingle has its
    whole sequence as one shingle; one without words, or with a NULL text, is linked with nothing.
    Rows with equal keys are one document with several texts; rows with a NULL key are left out.
    Exact copies are tied to the first of them and take no further part.
    """
    rows = texts.where(F.col(key).isNotNull() & F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(
        F.col(key).cast("long").alias("node"), F.col(text).alias("text")
    )
    marked = rows.select("node", F.md5("text").alias("content"))
    first = marked.groupBy("content").agg(F.min("node").alias("first"))
    copies = materialize(marked.join(first, "content").where("node <> first").distinct())
    originals = _without_copies(rows, copies)
    families = connected_components(_candidates(originals, rule)).withColumnRenamed("component", "family")
    links = _verified(originals, families, rule)
    return connected_components(links.unionByName(copies.select(F.col("node").alias("a"), F.col("first").alias("b"))))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its set size and component, for three-word shingles alike by 90 percent."""
    documents = corpus_table(spark, tables_dir, "documents")
    rule = Likeness(words=3, percent=90)
    found = near_duplicates(documents, "doc_id", "text", rule).withColumnRenamed("node", "doc_id")
    return (
        set_sizes(documents, "doc_id", "text", rule.words)
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
