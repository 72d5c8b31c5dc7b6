"""Order MinHash fingerprints: sketches that follow edit distance.

Every k-mer of a text is numbered by its occurrence, so repeats count. One hash of (k-mer,
occurrence) deals them to the components of the fingerprint; each component takes its smallest few,
puts them back in text order and hashes the tuple. Texts with the same k-mers in another order get
other fingerprints, which plain MinHash does not tell apart.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiuslens.llm.ragged import code_points
from radiuslens.llm.tables import corpus_table
from radiuslens.session import broadcast_if_small

KMER = 8
COMPONENTS = 64
# Bytes of text that are fingerprinted together with their neighbours.
BUCKET_BYTES = 8 << 20

ONE, TWO, THREE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
EMPTY = 0
SELECTED = 24


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * THREE
    x = (x ^ (x >> np.uint64(29))) * TWO
    return x ^ (x >> np.uint64(32))


def _kmers(points: np.ndarray) -> np.ndarray:
    """A hash of every run of KMER characters; a shorter text is one k-mer."""
    h = (points.astype(np.uint64) + np.uint64(1)) * ONE
    if len(h) < KMER:
        total = np.uint64(len(h))
        for x in h:
            total = (total ^ x) * TWO
        return np.array([total], np.uint64)
    width = 1
    while width < KMER:
        h = h[:-width] * TWO + (h[width:] ^ (h[width:] >> np.uint64(31)))
        width *= 2
    return h


def fingerprint(text: str) -> np.ndarray:
    """COMPONENTS numbers of 16 bits; 0 stands for a component without k-mers."""
    if not text:
        return np.zeros(COMPONENTS, np.uint16)
    with np.errstate(over="ignore"):
        kmers = _kmers(code_points(text))
        n = len(kmers)
        bits = np.uint64(max(1, n.bit_length()))
        low = (np.uint64(1) << bits) - np.uint64(1)
        # Sorted with their positions in the low bits, equal k-mers stand together in text order.
        packed = np.sort((_mixed(kmers) & ~low) | np.arange(n, dtype=np.uint64))
        key, place = packed >> bits, packed & low
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        if len(first) < n:
            occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
            key = key * ONE + occurrence.astype(np.uint64) * TWO
        else:
            key = key * ONE
        value = (_mixed(key) & ~low) | place
        shift = np.uint64(64 - COMPONENTS.bit_length() + 1)
        edges = np.arange(COMPONENTS, dtype=np.uint64) << shift
        # Two smallest values per component: of many, those below a limit that almost always holds two.
        small = value
        if n > 4 * SELECTED * COMPONENTS:
            limit = np.uint64(int(2.0**64 * SELECTED * COMPONENTS / n))
            small = value[(value << np.uint64(COMPONENTS.bit_length() - 1)) < limit]
        for candidates in (small, value):
            candidates = np.sort(candidates)
            bounds = np.append(np.searchsorted(candidates, edges), len(candidates))
            count = np.minimum(np.diff(bounds), 2)
            if len(candidates) == n or count.min() == 2:
                break
        padded = np.append(candidates, np.zeros(2, np.uint64))
        a, b = padded[bounds[:-1]], padded[bounds[:-1] + 1]
        b = np.where(count == 2, b, a)
        swap = (a & low) > (b & low)
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        pair = _mixed((a >> bits) * ONE + (b >> bits) * TWO + count.astype(np.uint64))
        return np.where(count == 0, EMPTY, 1 + pair % np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal components among those that either fingerprint fills; 1 for two empty ones."""
    filled = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def as_hex(mark: np.ndarray) -> str:
    return mark.astype(">u2").tobytes().hex()


def with_next(texts: DataFrame, key: str, text: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal texts to key ranges, each with a copy of the first text after it: (key, text, bucket, guest).

    The range after the last is the first. The driver sees one bound per range.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rank = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    rows = texts.select(F.col(key), body.alias(text), rank.alias("_rank"))
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = math.ceil(size / bucket_bytes)
    cuts = []
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        cuts = sorted({c for c in rows.agg(F.percentile_approx("_rank", shares, 20 * ranges)).first()[0] if math.isfinite(c)})
    splits = [-math.inf, *cuts, math.inf]
    if len(splits) > 2:
        dealt = Bucketizer(splits=splits, inputCol="_rank", outputCol="_bucket").transform(rows)
    else:
        dealt = rows.withColumn("_bucket", F.lit(0.0))
    firsts = dealt.groupBy("_bucket").agg(F.min("_rank").alias("_rank")).orderBy("_bucket").collect()
    before = [(r["_rank"], firsts[i - 1]["_bucket"]) for i, r in enumerate(firsts)]
    guests = broadcast_if_small(texts.sparkSession.createDataFrame(before, "_rank double, _before double"))
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("guest"))
    copy = F.struct(F.col("_before").alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return dealt.join(guests, "_rank", "left").select(key, text, F.explode(places).alias("_to")).select(key, text, "_to.*")


def fingerprint_edits(texts: DataFrame, key: str, text: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Fingerprints of every text and of its edit, and how alike they are.

    The edit replaces the last half of the characters by as many from the start of the next text in
    key order (all of it, if it is shorter); the first text follows the last. A NULL text is an empty
    one. Rows with equal keys follow each other in the order of their texts; NULL keys come first.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["guest", key, text], na_position="first", kind="stable")
        own = int((~rows["guest"]).sum())
        bodies = rows[text].tolist()[: own + 1]
        marks = [fingerprint(t) for t in bodies]
        out = []
        for i in range(own):
            body, half = bodies[i], len(bodies[i]) // 2
            edited = body[: len(body) - half] + bodies[i + 1][:half]
            mark = fingerprint(edited)
            out.append((len(body), hashlib.sha256(edited.encode()).hexdigest(), as_hex(marks[i]), as_hex(mark), likeness(marks[i], mark), likeness(marks[i], marks[i + 1])))
        made = pd.DataFrame(out, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        return pd.concat([rows[[key]].iloc[:own].reset_index(drop=True), made], axis=1)

    kind = texts.schema[key].dataType.simpleString()
    return (
        with_next(texts, key, text, bucket_bytes)
        .groupBy("bucket")
        .applyInPandas(
            run,
            f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order MinHash fingerprints of all documents and of their edits."""
    return fingerprint_edits(corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
