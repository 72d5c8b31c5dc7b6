"""Session helpers: the shared working folder and the small-side broadcast check."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have before it is broadcast explicitly.
BROADCAST_ROW_LIMIT = 200_000
# The same for a table of a few numbers a row that is joined with long texts.
ID_ROW_LIMIT = 4_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the checkpoint folder that the session names (``spark.checkpoint.dir`` at start, or
    ``SparkContext.setCheckpointDir``). A local session that names none gets a fresh local folder;
    on a cluster, where executors could not see such a folder, that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not re.match(r"local(\[|$)", context.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that the driver and all executors share."
                )
            path = tempfile.mkdtemp(prefix="radiuslens-")
        context.setCheckpointDir(path)
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``limit`` rows; otherwise leave it to the planner."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """Broadcast a narrow table of ids, so that the texts joined with it stay where they are read.

    A shuffle would write all texts to disk. ``ids`` is counted first, so it should be stored or cheap.
    """
    return F.broadcast(ids) if ids.count() <= ID_ROW_LIMIT else ids


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a plan: it is computed once, its lineage
    is cut (a lost executor re-reads the files instead of recomputing the windows), and the plans
    built on it stay small.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
