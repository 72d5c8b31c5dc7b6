"""Placing intervals and points on an hour grid.

Hours are handled as whole-hour indices (hours since 1970-01-01), so every join to the grid is an
equi-join on a ``long`` instead of a range join: an interval is exploded into the hours it touches
(after clipping to the grid's span, so the output never exceeds what the result needs), and a
point maps to its hour by arithmetic.
"""

from __future__ import annotations

import datetime as dt
import math
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiuslens.functions import hour_index, minute_index
from radiuslens.session import broadcast_if_small

HOUR = "hour_idx"
# About how many hours one task makes out of intervals; a group-by on them keeps as many in memory.
HOURS_PER_TASK = 2_000_000
# About how many hours one task groups and sorts. Such rows shrink to a few bytes each when they are
# shuffled, so a planner that goes by bytes would give one task tens of millions of them.
GROUPED_HOURS_PER_TASK = 500_000


class HourGrid:
    """An hour calendar (``period_start`` rows on whole hours) and its index span."""

    def __init__(self, hours: DataFrame):
        self.hours = hours.select("period_start", hour_index("period_start").alias(HOUR))
        bounds = self.hours.agg(F.min(HOUR).alias("lo"), F.max(HOUR).alias("hi")).first()
        self.lo = bounds["lo"]
        self.hi = None if bounds["hi"] is None else bounds["hi"] + 1

    @cached_property
    def _checked(self) -> DataFrame:
        return broadcast_if_small(self.hours)

    def indexed(self) -> DataFrame:
        """(period_start, hour_idx), broadcast after its size is checked once."""
        return self._checked

    def since(self, start: dt.datetime) -> "HourGrid":
        """The hours from ``start`` (a whole hour) on, without reading or counting the calendar again.

        Plans for different starts share their compiled code: Spark writes numbers and times into the
        code, but not texts and decimals, so the start is compared as text and clips as a decimal.
        """
        later = copy(self)
        from_start = F.col("period_start").cast("string") >= start.isoformat(sep=" ")
        later.hours = self.hours.where(from_start)
        later._checked = self.indexed().where(from_start)
        if self.lo is not None:
            later.lo = max(self.lo, int((start - dt.datetime(1970, 1, 1)).total_seconds() // 3600))
        return later

    def clip(self, start: Column, end: Column) -> tuple[Column, Column]:
        lo = F.lit(self.lo if self.lo is not None else 0).cast("decimal(20,0)")
        hi = F.lit(self.hi if self.hi is not None else 0).cast("long")
        # greatest/least skip NULLs, so a NULL bound must stay NULL explicitly.
        both = start.isNotNull() & end.isNotNull()
        return F.when(both, F.greatest(start.cast("decimal(20,0)"), lo).cast("long")), F.when(both, F.least(end, hi))


def spread_intervals(df: DataFrame, grid: HourGrid, start: str, end: str) -> DataFrame:
    """``df`` dealt out to as many tasks as the hours of its intervals call for.

    Intervals are few and short rows, so the planner puts them into one task, which then explodes them all.
    ``df`` is read once more to count the hours, so it should be stored or cheap.
    """
    tasks = math.ceil(interval_hours(df, grid, start, end) / HOURS_PER_TASK)
    return df.repartition(tasks) if tasks > 1 else df


def interval_hours(df: DataFrame, grid: HourGrid, start: str, end: str) -> int:
    """About how many grid hours the intervals of ``df`` cover, each interval counted for itself."""
    first, last = grid.clip(hour_index(start), hour_index(end) + 1)
    return df.agg(F.sum(F.greatest(last - first, F.lit(0)))).first()[0] or 0


def grouping_tasks(df: DataFrame, grid: HourGrid, start: str, end: str) -> int:
    """How many tasks should group the hours of the intervals in ``df``, which should be stored or cheap."""
    hours = interval_hours(df, grid, start, end)
    return max(math.ceil(hours / GROUPED_HOURS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)


def explode_hours(df: DataFrame, grid: HourGrid, start_idx: Column, end_idx: Column) -> DataFrame:
    """One row per grid hour ``h`` with ``start_idx <= h < end_idx``; empty or NULL intervals vanish.

    Adds ``hour_idx`` and ``period_start``; hours missing from the calendar are dropped.
    """
    s, e = grid.clip(start_idx, end_idx)
    out = df.withColumn("_s", s).withColumn("_e", e).where(F.col("_s") < F.col("_e"))
    out = out.withColumn(HOUR, F.explode(F.sequence(F.col("_s"), F.col("_e") - 1))).drop("_s", "_e")
    return out.join(grid.indexed(), on=HOUR, how="inner")


def minute_overlaps(df: DataFrame, grid: HourGrid, start, end) -> DataFrame:
    """Split ``[start, end)``, both truncated to the minute, over the grid hours it overlaps.

    Adds ``hour_idx``, ``period_start`` and ``overlap_minutes`` (at least 1 on every row).
    """
    s_min = minute_index(start)
    e_min = minute_index(end)
    out = df.withColumn("_sm", s_min).withColumn("_em", e_min).where(F.col("_sm") < F.col("_em"))
    out = explode_hours(out, grid, F.floor(F.col("_sm") / 60).cast("long"), F.floor((F.col("_em") - 1) / 60).cast("long") + 1)
    overlap = F.least(F.col("_em"), (F.col(HOUR) + 1) * 60) - F.greatest(F.col("_sm"), F.col(HOUR) * 60)
    return out.withColumn("overlap_minutes", overlap.cast("long")).drop("_sm", "_em")


def point_hours(df: DataFrame, ts: str, closed: str = "left") -> DataFrame:
    """Add ``hour_idx``: the hour bucket(s) of point ``ts``.

    ``closed='left'`` uses half-open hours ``[h, h+1)``. ``closed='both'`` uses ``[h, h+1]``: a
    point exactly on the hour also lands in the previous hour, so it is counted twice.
    """
    h = hour_index(ts)
    if closed == "left":
        return df.withColumn(HOUR, h)
    on_hour = (F.minute(ts) == 0) & (F.date_part(F.lit("SECOND"), F.col(ts)) == F.lit(0))
    hours = F.when(on_hour, F.array(h, h - 1)).otherwise(F.array(h))
    return df.withColumn(HOUR, F.explode(hours))


def period_change(
    df: DataFrame, key: str, hour_col: str, measures: dict[str, str], lag_hours: int = 168, how: str = "left"
) -> DataFrame:
    """Add ``<measure>_wow_variation`` style differences against the same key ``lag_hours`` earlier.

    ``measures`` maps output name to measure column. Matching is an equi-join on (key, hour - lag),
    so a missing earlier hour gives NULL rather than a wrong neighbour, and a NULL key never matches.
    """
    earlier = df.select(
        F.col(key).alias("_pk"),
        (F.col(hour_col) + lag_hours).alias("_ph"),
        *[F.col(m).alias(f"_p_{m}") for m in set(measures.values())],
    )
    joined = df.join(earlier, (df[key] == earlier["_pk"]) & (df[hour_col] == earlier["_ph"]), how)
    for out, m in measures.items():
        joined = joined.withColumn(out, F.col(m) - F.col(f"_p_{m}"))
    return joined.drop("_pk", "_ph", *[f"_p_{m}" for m in set(measures.values())])


def period_change_unique(
    df: DataFrame, key: str, hour_col: str, measures: dict[str, str], lag_hours: int = 168, slot: str | None = None
) -> DataFrame:
    """:func:`period_change` for input unique on (key, hour), without a join.

    Hours that lie whole periods apart share a window, so a row's predecessor there is its earlier
    counterpart if it lies exactly ``lag_hours`` back. The input is read once, and the rows of one
    key spread over ``lag_hours`` windows. A NULL key never finds an earlier row. ``slot`` names a
    column that holds :func:`period_slot`; input that is already dealt out by it isn't shuffled again.
    """
    window = Window.partitionBy(key, slot or period_slot(hour_col, lag_hours)).orderBy(hour_col)
    matches = F.col(key).isNotNull() & (F.lag(hour_col).over(window) == F.col(hour_col) - lag_hours)
    return df.select(
        "*", *[F.when(matches, F.col(m) - F.lag(m).over(window)).alias(out) for out, m in measures.items()]
    )


def period_slot(hour_col: str, lag_hours: int = 168) -> Column:
    """A number that hours share when whole periods lie between them."""
    return F.pmod(F.col(hour_col), F.lit(lag_hours))
