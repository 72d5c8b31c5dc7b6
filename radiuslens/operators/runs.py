"""Gaps and islands over a keyed change log: change flags, run ordinals, runs and their baselines.

A change log holds one value per key and time; a value lasts until the key's next event. A *run*
is a maximal stretch of consecutive events with the same value. A run *qualifies* when it closed
after more than ``min_minutes``; the key's *baseline* at a run is the value of the latest
qualifying run at or before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiuslens.functions import minutes_between
from radiuslens.operators.sequence import day_bucket, with_forward_fill

_B = "_run_bucket"


def flag_changes(log: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Per event: ``previous_value``, ``next_ts`` (next event time, even if the value repeats),
    ``is_change`` (1 when the previous value exists and differs) and ``run_ordinal`` (0 for the
    key's first run, rising by one at each change).

    One pass partitioned by (key, day): a window inside each day, then a one-row-per-(key, day)
    summary that supplies each day's neighbours and the number of changes before it.
    """
    d = log.withColumn(_B, day_bucket(ts))
    inner = Window.partitionBy(key, _B).orderBy(ts)
    outer = Window.partitionBy(key).orderBy(_B)
    prev = F.lag(F.col(value)).over(inner)
    d = d.select(
        *log.columns, _B,
        prev.alias("_prev"),
        F.lead(F.col(ts)).over(inner).alias("_next"),
    )
    d = d.withColumn("_chg", F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value)), 1).otherwise(0))
    d = d.withColumn("_cum", F.sum("_chg").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = d.groupBy(key, _B).agg(
        F.min_by(value, ts).alias("_first_v"),
        F.max_by(value, ts).alias("_last_v"),
        F.min(ts).alias("_first_ts"),
        F.sum("_chg").alias("_inside"),
    )
    summary = summary.select(
        key, _B, "_inside",
        F.lag("_last_v").over(outer).alias("_prev_last"),
        F.lead("_first_ts").over(outer).alias("_next_first"),
        F.when(F.lag("_last_v").over(outer).isNotNull() & (F.lag("_last_v").over(outer) != F.col("_first_v")), 1)
        .otherwise(0).alias("_edge"),
    )
    summary = summary.withColumn(
        "_before",
        F.coalesce(F.sum(F.col("_inside") + F.col("_edge")).over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    d = d.join(summary, [key, _B], "left")
    return d.select(
        *log.columns,
        F.coalesce(F.col("_prev"), F.col("_prev_last")).alias("previous_value"),
        F.coalesce(F.col("_next"), F.col("_next_first")).alias("next_ts"),
        F.when(F.col("_prev").isNull(), F.col("_edge")).otherwise(F.col("_chg")).alias("is_change"),
        (F.col("_before") + F.col("_edge") + F.col("_cum")).cast("long").alias("run_ordinal"),
    )


def collapse_runs(events: DataFrame, key: str, ts: str, value: str, min_minutes: int = 1440) -> DataFrame:
    """One row per run from :func:`flag_changes` output.

    Columns: key, run_ordinal, value, run_start, run_end (next run's start, NULL for the last),
    last_event (the run's latest event time), event_count, duration_minutes (NULL when open) and
    qualifies (duration over ``min_minutes``; never for the open last run). A run ends where its
    last event's successor starts, so no join between runs is needed.
    """
    runs = events.groupBy(key, "run_ordinal").agg(
        F.min(value).alias(value),
        F.min(ts).alias("run_start"),
        F.max(ts).alias("last_event"),
        F.max_by("next_ts", ts).alias("run_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    dur = minutes_between("run_start", "run_end")
    return runs.withColumn("duration_minutes", dur).withColumn(
        "qualifies", F.coalesce(F.col("duration_minutes") > F.lit(min_minutes), F.lit(False))
    )


def carry_baseline(runs: DataFrame, key: str, value: str, out: str = "baseline") -> DataFrame:
    """Add ``out``: the value of the key's latest qualifying run at or before each run."""
    runs = runs.withColumn("_q", F.when(F.col("qualifies"), F.col(value)))
    return with_forward_fill(runs, [key], "run_ordinal", "_q", out, bucket=day_bucket("run_start")).drop("_q")
