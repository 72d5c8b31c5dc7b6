"""Ordered operations within a key that stay parallel when one key holds much of the data.

A window partitioned by the key alone sends every row of a key to one task, so a key with a third
of all rows would be sorted by a single core. These operators partition by the key *and* a
bucket of the ordering column (by default its calendar day), work inside each bucket with an
ordinary window, and then repair the bucket edges from a per-bucket summary. The summary holds
one row per (key, bucket), so it stays small even for the hottest key, and the main rows are
shuffled once, on (key, bucket).

``bucket`` must never decrease as ``order`` increases within a key, and ``order`` must be
unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def day_bucket(order: str) -> Column:
    """Default bucket: the calendar day of a timestamp ordering column."""
    return F.to_date(F.col(order))


def _prep(df: DataFrame, key: Sequence[str], order: str, bucket: Column | None):
    bucket = day_bucket(order) if bucket is None else bucket
    d = df.withColumn(_B, bucket)
    inner = Window.partitionBy(*key, _B).orderBy(order)
    outer = Window.partitionBy(*key).orderBy(_B)
    return d, inner, outer


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the previous row's and the next row's values within each key.

    ``previous={"prev_x": "x"}`` adds ``prev_x``, the value of ``x`` on the key's previous row
    by ``order`` (NULL on the first row); ``following`` does the same for the next row.
    """
    previous = previous or {}
    following = following or {}
    d, inner, outer = _prep(df, key, order, bucket)
    d = d.withColumn("_seq_first", F.lag(F.col(order)).over(inner).isNull())
    d = d.withColumn("_seq_last", F.lead(F.col(order)).over(inner).isNull())
    for out, c in previous.items():
        d = d.withColumn(out, F.lag(F.col(c)).over(inner))
    for out, c in following.items():
        d = d.withColumn(out, F.lead(F.col(c)).over(inner))

    aggs = []
    if previous:
        aggs.append(F.max_by(F.struct(*[F.col(c).alias(c) for c in set(previous.values())]), order).alias("_seq_l"))
    if following:
        aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in set(following.values())]), order).alias("_seq_f"))
    if not aggs:
        return d.drop(_B, "_seq_first", "_seq_last")
    summary = d.groupBy(*key, _B).agg(*aggs)
    cols = [*key, _B]
    if previous:
        cols.append(F.lag("_seq_l").over(outer).alias("_seq_pl"))
    if following:
        cols.append(F.lead("_seq_f").over(outer).alias("_seq_nf"))
    summary = summary.select(*cols)

    d = d.join(summary, on=[*key, _B], how="left")
    for out, c in previous.items():
        d = d.withColumn(out, F.when(F.col("_seq_first"), F.col("_seq_pl")[c]).otherwise(F.col(out)))
    for out, c in following.items():
        d = d.withColumn(out, F.when(F.col("_seq_last"), F.col("_seq_nf")[c]).otherwise(F.col(out)))
    drop = [_B, "_seq_first", "_seq_last"] + (["_seq_pl"] if previous else []) + (["_seq_nf"] if following else [])
    return d.drop(*drop)


def with_running_sum(
    df: DataFrame, key: Sequence[str], order: str, value: str, out: str, bucket: Column | None = None
) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the key's rows up to and including this one."""
    d, inner, outer = _prep(df, key, order, bucket)
    frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_seq_in", F.sum(F.col(value)).over(frame))
    totals = d.groupBy(*key, _B).agg(F.sum(F.col(value)).alias("_seq_t"))
    totals = totals.select(
        *key,
        _B,
        F.coalesce(
            F.sum("_seq_t").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_seq_off"),
    )
    d = d.join(totals, on=[*key, _B], how="left")
    d = d.withColumn(out, F.coalesce(F.col("_seq_in"), F.lit(0)) + F.col("_seq_off"))
    return d.drop(_B, "_seq_in", "_seq_off")


def with_forward_fill(
    df: DataFrame, key: Sequence[str], order: str, value: str, out: str, bucket: Column | None = None
) -> DataFrame:
    """Add ``out``, the last non-NULL ``value`` of the key up to this row; NULL before the first."""
    d, inner, outer = _prep(df, key, order, bucket)
    frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_seq_in", F.last(F.col(value), ignorenulls=True).over(frame))
    lasts = d.groupBy(*key, _B).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_seq_bl")
    )
    lasts = lasts.select(
        *key,
        _B,
        F.last("_seq_bl", ignorenulls=True)
        .over(outer.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_seq_carry"),
    )
    d = d.join(lasts, on=[*key, _B], how="left")
    d = d.withColumn(out, F.coalesce(F.col("_seq_in"), F.col("_seq_carry")))
    return d.drop(_B, "_seq_in", "_seq_carry")


def latest_per_key(df: DataFrame, key: Sequence[str], ordering: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that is largest by ``ordering`` (NULLs lowest), all columns kept.

    Planned as a partial then final aggregate over a struct, so repeated keys are combined on the
    map side before the shuffle instead of being sorted in one task. Columns that are ordered by
    name are shuffled once, not a second time as data.
    """
    rest = [c for c in df.columns if c not in key]
    order_fields = [o if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(ordering)]
    packed = F.struct(*order_fields, *[c for c in rest if c not in [o for o in ordering if isinstance(o, str)]])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in rest]).select(*df.columns)
