"""Language identification with a string kernel.

Two texts are as alike as the character n-grams of one to four letters that both contain: the
blended-spectrum presence kernel |A and B| / sqrt(|A| |B|) over n-grams hashed to a fixed number of
buckets. One kernel ridge regression per language is fitted in the span of a few landmark texts
(the Nystroem approximation). A text's kernel values with the landmarks are a matrix product, and so
are the regressions over them; the product of the two fixed matrices is taken once, and a batch of
texts is scored by a single product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiuslens.llm.ragged import code_points
from radiuslens.llm.tables import corpus_table
from radiuslens.session import broadcast_if_small

UNDETERMINED = "und"
BUCKETS = 1 << 15
LONGEST_GRAM = 4
# Labelled texts per language that the regressions are fitted on, and landmarks among them.
TRAINING_TEXTS = 300
LANDMARKS = 60
RIDGE = 1e-3
BATCH_TEXTS = 128
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_presence(text: str) -> np.ndarray:
    """Which buckets hold an n-gram of the text; all False if it has no letters.

    Letters count in lower case, and every run of other signs as one blank.
    """
    found = np.zeros(BUCKETS, bool)
    lower = text.lower()
    points = code_points(lower)
    # Letters are what Python calls alphabetic; each distinct character is asked once.
    letters = np.array([ord(c) for c in set(lower) if c.isalpha()], np.uint32)
    if not len(letters):
        return found
    is_letter = np.zeros(max(int(points.max()), int(letters.max())) + 1, bool)
    is_letter[letters] = True
    kept = is_letter[points]
    kept[1:] |= kept[:-1]
    symbols = np.where(is_letter[points], points, 32)[kept].astype(np.uint64)
    gram = np.zeros(len(symbols), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        if len(symbols) < n:
            break
        gram = (gram[: len(symbols) - n + 1] + symbols[n - 1 :] + np.uint64(n)) * MULTIPLIER
        found[(gram >> np.uint64(49)).astype(np.int64)] = True
    return found


@dataclass
class KernelModel:
    languages: list[str]
    # Buckets x languages: the landmarks' presence vectors times the regressions' weights.
    weights: np.ndarray

    def score(self, presence: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(1, presence.sum(axis=1, keepdims=True)))
        return presence.astype(np.float32) @ self.weights / size


def fit(presence: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> KernelModel:
    """One-versus-rest kernel ridge regression; the first ``landmarks`` texts of a language are landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return KernelModel([], np.zeros((BUCKETS, 0), np.float32))
    of = np.array([languages.index(x) for x in labels])
    unit = lambda rows: rows.astype(np.float32) / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True, dtype=np.float32)))
    marks = unit(presence[np.concatenate([np.flatnonzero(of == i)[:landmarks] for i in range(len(languages))])])
    # Presence takes a byte a bucket; only a few rows at a time are widened for the product.
    steps = range(0, len(presence), BATCH_TEXTS)
    to_marks = np.concatenate([unit(presence[i : i + BATCH_TEXTS]) @ marks.T for i in steps]).astype(float)
    between = (marks @ marks.T).astype(float)
    target = (of[:, None] == np.arange(len(languages))).astype(float)
    # Each language weighs as much as any other, however many texts it has.
    weight = 1 / np.bincount(of)[of][:, None]
    normal = to_marks.T @ (weight * to_marks) + ridge * between + 1e-9 * np.eye(len(marks))
    alpha = np.linalg.solve(normal, to_marks.T @ (weight * target))
    return KernelModel(languages, marks.T @ alpha.astype(np.float32))


def train(labelled: DataFrame, key: str, text: str, label: str, per_language: int = TRAINING_TEXTS) -> KernelModel:
    """Fit on at most ``per_language`` texts of each language, chosen by the hash of their key.

    Only the presence bits of these texts reach the driver, a fixed number of bytes for each.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    # First the best of each part of a language, then of these, so no task ranks a whole language.
    chosen = rows.select("key", "label", F.xxhash64("key").alias("order"))
    for parts in (["label", F.pmod("order", F.lit(64))], ["label"]):
        rank = F.row_number().over(Window.partitionBy(*parts).orderBy("order", "key"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(gram_presence(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(packed, pa.binary())], names=["key", "label", "bits"])

    rows = (
        rows.join(broadcast_if_small(chosen.select("key", "label").distinct()), ["key", "label"], "left_semi")
        .mapInArrow(bits, f"key {rows.schema['key'].dataType.simpleString()}, label string, bits binary")
        # Of several texts under one key, one is taken, so a key that recurs does not grow the sample.
        .groupBy("key", "label")
        .agg(F.min("bits").alias("bits"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .collect()
    )
    rows = [r for r in rows if any(r["bits"])]
    presence = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8)).reshape(len(rows), BUCKETS)
    return fit(presence, [r["label"] for r in rows])


def identify(texts: list[str | None], model: KernelModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text, read as a whole.

    A text that is NULL or has no letters is undetermined with score 0, as is every text if the
    model knows no language. The score is the best regression's value, kept between 0 and 1.
    """
    names, values = [], []
    languages = np.array([*model.languages, UNDETERMINED], object)
    for at in range(0, len(texts), BATCH_TEXTS):
        presence = np.array([gram_presence(t or "") for t in texts[at : at + BATCH_TEXTS]])
        scores = np.hstack([model.score(presence), np.full((len(presence), 1), -np.inf)])
        best = scores.argmax(axis=1)
        best[~presence.any(axis=1)] = len(model.languages)
        names.append(languages[best])
        values.append(np.where(best == len(model.languages), 0.0, np.clip(scores[np.arange(len(best)), best], 0.0, 1.0)))
    return np.concatenate([languages[:0], *names]), np.concatenate([np.zeros(0), *values])


def language_of(spark: SparkSession, text: Column, model: KernelModel) -> Column:
    """A struct of lang_pred and score for a text column; see ``identify``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        names, values = identify(texts.tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": values.astype(float)})

    return run(text)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a NULL one has none."""

    @F.pandas_udf("boolean")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: any(c.isalpha() for c in t or "")).astype(bool)

    return run(text)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from; NULL keys do not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    outside = held_out("doc_id", 5, 0)
    model = train(documents.where(~outside & F.col("doc_id").isNotNull()), "doc_id", "text", "lang")
    found = documents.select("doc_id", language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", outside.alias("held_out"), "found.lang_pred", "found.score")
