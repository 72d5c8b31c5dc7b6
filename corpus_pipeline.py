"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet and read again, and
returns a table with the same columns; the last returns the packed pieces. ``run`` applies all of
them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiuslens.llm import jaccard_join, language, packing, secrets
from radiuslens.llm.tables import corpus_table
from radiuslens.session import broadcast_ids, new_work_dir


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those with no text or no letters.

    If no document is labelled, there is no language to tell, and all texts with letters stay.
    """
    model = language.train(docs.where(F.col("doc_id").isNotNull()), "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    found = language.language_of(spark, F.col("text"), model)["lang_pred"]
    return docs.where(found != language.UNDETERMINED)


def keep_first_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are alike by 80 percent."""
    groups = jaccard_join.near_duplicates(docs, "doc_id", "text", jaccard_join.Likeness(words=5, percent=80))
    later = groups.where("node <> component").select(F.col("node").alias("doc_id"))
    return docs.join(broadcast_ids(later), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; the documents stay."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    found = secrets.scan_versions(docs.select(others, "text"), f"{new_work_dir(spark, 'secret-ledger')}/ledger")
    has_secret = F.size("findings") > 0
    masked = found.withColumn("text", F.when(has_secret, secrets.redact(F.col("text"), F.col("findings"))).otherwise(F.col("text")))
    changed = {"text": F.col("text"), "n_chars": F.when(has_secret, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return masked.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences without two from one source or duplicate cluster."""
    return packing.pack(docs, "doc_id", F.octet_length("text"), F.col("source"), packing.same_text(F.col("text")))


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_first_of_alike),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each stage's table stays in the session's shared folder."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
