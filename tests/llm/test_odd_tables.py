"""Every corpus operator on empty tables, missing values, repeated rows and columns with clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from radiuslens.llm import  vector_neighbours, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["node", "component", "family", "content", "findings", "_blob", "bin_id", "length", "_rank", "_key", "key", "bits", "_found", "blob", "mark", "bucket"]

# Invented rows: a missing value in each column, repeated rows and ids, and texts without letters.
ROWS = [
    (1, "the cat sat on the mat and the dog ran off", "en", "web", 42),
    (1, "the cat sat on the mat and the dog ran off", "en", "web", 42),
    (1, "another text under the same id", "en", "web", 30),
    (2, None, "en", "web", None),
    (3, "", None, None, 0),
    (4, "12 % -- 7", "en", "", 9),
    (None, "a text without an id", "en", "web", 20),
    (5, "der Hund und die Katze sind nicht im Haus", "de", "web", 41),
    (6, "x " * 30_000, "en", "web", 60_000),
    (None, None, None, None, None),
]


def stored(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.select("*", *[F.lit("x").alias(n) for n in CLASHING]).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_odd_pages_and_vectors(spark, tmp_path):
    pages = [(1, "u", "a"), (1, "u", "a"), (2, None, None), (None, "v", "b"), (3, "w", "a")]
    for part, rows in (("none", []), ("odd", pages)):
        folder = f"{tmp_path}/{part}"
        spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).write.parquet(f"{folder}/pages.parquet")
        assert warc.archived_pages(spark, folder).count() == len(rows)
        vectors = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (2, [1.0, None], 1), (3, [1.0], 1)] if rows else []
        table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1))
        table.write.parquet(f"{folder}/embeddings.parquet")
        assert vector_neighbours.near_duplicate_vectors(spark, folder).count() == len(vectors)


def test_pipeline_keeps_documents_when_none_is_labelled(spark, tmp_path):
    rows = [(i, text, None, source, n) for i, text, _, source, n in ROWS]
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, stored(spark, tmp_path, rows)).collect()}
    assert found == {r[0] for r in ROWS} - {2, 3, 4}
