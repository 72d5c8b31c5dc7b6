"""Readers of the corpus tables in a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Bytes of stored input that one task of a per-document operator is given.
TASK_BYTES = 16 << 20


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; any store that Spark reads will do."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shards_for(rows: int, rows_per_shard: int) -> int:
    """How many shards keep the mean shard at ``rows_per_shard`` rows; at least one."""
    return max(1, math.ceil(rows / rows_per_shard))
