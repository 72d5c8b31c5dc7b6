"""Texts stay where they are read, however many ids they are joined with."""

from pyspark.sql import functions as F

from radiuslens.llm.jaccard_join import _without_copies
from radiuslens.session import materialize


def test_leaving_out_copies_does_not_shuffle_texts(spark):
    rows = spark.range(250_010).select(F.col("id").alias("node"), F.concat(F.lit("text "), "id").alias("text"))
    copies = materialize(rows.where("node < 250000").select("node", F.md5("text").alias("content")))
    left = _without_copies(rows, copies)
    assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["node"] for r in left.collect()) == list(range(250_000, 250_010))
