"""The hourly mart: revenue, purchases and reduction time per delivery area and hour.

Corrected mode puts covered hours, purchases and reduction minutes below one another and sums them
in one group-by per (hour, area) instead of a chain of joins; week-over-week changes come from a
window over hours a week apart. No step pairs purchases with events, so there is no fan-out to undo.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.functions import hour_index, nearest_hour, surrogate_key
from radiuslens.operators.grid import (
    HOUR,
    HourGrid,
    explode_hours,
    grouping_tasks,
    minute_overlaps,
    period_change,
    period_change_unique,
    period_slot,
    point_hours,
    spread_intervals,
)
from radiuslens.plans.cleaning import AREA, dedupe_purchases
from radiuslens.plans.defaults import DEFAULT, RadiusHistory
from radiuslens.plans.reductions import reduction_events, reduction_events_as_written
from radiuslens.session import materialize
from radiuslens.sources.tables import RawTables

MONEY = "decimal(18,2)"
WEEK_HOURS = 168
MART_COLUMNS = [
    "delivery_area_per_hour_id",
    "period_start",
    AREA,
    DEFAULT,
    "revenue",
    "purchase_count",
    "reduction_duration",
    "reduction_count",
    "revenue_wow_variation",
    "purchase_count_wow_variation",
    "reduction_duration_wow_variation",
    "reduction_count_wow_variation",
]


def money(col) -> F.Column:
    """Amounts are stored as doubles with two decimals; sum them as exact cents."""
    return F.coalesce(F.col(col).cast(MONEY), F.lit(0).cast(MONEY))


def hourly_coverage(grid: HourGrid, reductions: DataFrame) -> DataFrame:
    """Hours each area covers: ``nearest_hour(start) <= h < nearest_hour(end)`` for every
    reduction-event row with an end, plus one row with NULL area per hour nobody covers.

    Columns: hour_idx, period_start, area, default, event_started_timestamp, is_frontfill.
    """
    rows = reductions.where(F.col("event_ended_timestamp").isNotNull()).select(
        AREA, DEFAULT, "event_started_timestamp", "is_frontfill",
        hour_index(nearest_hour("event_started_timestamp")).alias("_sh"),
        hour_index(nearest_hour("event_ended_timestamp")).alias("_eh"),
    )
    covered = explode_hours(rows, grid, F.col("_sh"), F.col("_eh")).drop("_sh", "_eh")
    nobody = grid.hours.join(covered.select(HOUR).distinct(), on=HOUR, how="left_anti").select(
        HOUR,
        "period_start",
        F.lit(None).cast("string").alias(AREA),
        F.lit(None).cast("long").alias(DEFAULT),
        F.lit(None).cast("timestamp_ntz").alias("event_started_timestamp"),
        F.lit(None).cast("boolean").alias("is_frontfill"),
    )
    return covered.select(*nobody.columns).unionByName(nobody)


def hourly_revenue(grid: HourGrid, purchases: DataFrame, ts: str = "time_received", closed: str = "left") -> DataFrame:
    """Revenue (exact, as decimal ``revenue_exact``) and purchase count per (hour, area) of ``ts``.

    Only purchases with a non-NULL area inside the grid count. ``closed='both'`` counts a purchase
    exactly on the hour in both adjoining hours.
    """
    p = purchases.where(F.col(AREA).isNotNull() & F.col(ts).isNotNull())
    p = point_hours(p, ts, closed)
    agg = p.groupBy(HOUR, AREA).agg(
        F.sum(money("end_amount_with_vat_eur")).alias("revenue_exact"),
        F.count("purchase_id").alias("purchase_count"),
    )
    return agg.join(grid.indexed(), on=HOUR, how="inner")


def reduction_parts(grid: HourGrid, reductions: DataFrame) -> DataFrame:
    """Flagged reduction intervals split over the hours they overlap.

    Intervals are ``[start, end)`` truncated to the minute, so summed over hours an interval inside
    the grid contributes exactly its minute length.
    """
    flagged = reductions.where((F.col("is_radius_reduction") == 1) & F.col("event_ended_timestamp").isNotNull())
    return minute_overlaps(flagged.select(AREA, "event_started_timestamp", "event_ended_timestamp"), grid,
                           "event_started_timestamp", "event_ended_timestamp")


def hourly_reductions(grid: HourGrid, reductions: DataFrame) -> DataFrame:
    """Minutes and count of flagged reduction intervals overlapping each (hour, area)."""
    return reduction_parts(grid, reductions).groupBy(HOUR, "period_start", AREA).agg(
        F.sum("overlap_minutes").alias("reduction_minutes"),
        F.count(F.lit(1)).alias("reduction_count"),
    )


def mart_tasks(grid: HourGrid, reductions: DataFrame) -> int:
    """How many tasks should group the mart's hours. ``reductions`` should be stored or cheap."""
    return grouping_tasks(reductions, grid, "event_started_timestamp", "event_ended_timestamp")


def hourly_impact_exact(grid: HourGrid, reductions: DataFrame, purchases: DataFrame, tasks: int | None = None) -> DataFrame:
    """The corrected mart with exact measures: ``revenue_exact`` (decimal), ``reduction_minutes``
    and their weekly changes ``revenue_wow_exact`` and ``reduction_minutes_wow``, plus ``hour_idx``.
    Reports that sum mart rows use these, so their totals stay exact.

    Rows are shuffled once, by area and hour of the week, which serves the sums as well as the weekly
    changes. ``tasks`` (see :func:`mart_tasks`) keeps the hours of one task few in large tables.
    """
    spent = purchases.where(F.col(AREA).isNotNull() & F.col("time_received").isNotNull())
    parts = [
        hourly_coverage(grid, reductions).select(HOUR, AREA, "period_start", DEFAULT),
        point_hours(spent, "time_received").select(
            HOUR, AREA, money("end_amount_with_vat_eur").alias("revenue"), F.col("purchase_id").isNotNull().alias("bought")
        ),
        reduction_parts(grid, reductions).select(HOUR, AREA, "overlap_minutes"),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn("_slot", period_slot(HOUR, WEEK_HOURS))
    combined = combined.repartition(*([tasks] if tasks else []), AREA, "_slot")
    # A NULL area only comes from uncovered hours, so grouping NULL with NULL is intended. Only
    # covered and uncovered hours of the calendar carry a period_start.
    per_hour = combined.groupBy(HOUR, AREA, "_slot").agg(
        F.max("period_start").alias("period_start"),
        F.max(DEFAULT).alias(DEFAULT),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("revenue_exact"),
        F.count_if("bought").alias("purchase_count"),
        F.coalesce(F.sum("overlap_minutes"), F.lit(0)).cast("long").alias("reduction_minutes"),
        F.count("overlap_minutes").alias("reduction_count"),
    ).where(F.col("period_start").isNotNull())
    return period_change_unique(
        per_hour,
        AREA,
        HOUR,
        {
            "revenue_wow_exact": "revenue_exact",
            "purchase_count_wow_variation": "purchase_count",
            "reduction_minutes_wow": "reduction_minutes",
            "reduction_count_wow_variation": "reduction_count",
        },
        lag_hours=WEEK_HOURS,
        slot="_slot",
    ).drop("_slot")


def format_mart(exact: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Public mart columns from :func:`hourly_impact_exact` output, and the columns named in ``keep``."""
    return exact.select(
        surrogate_key("period_start", AREA).alias("delivery_area_per_hour_id"),
        "period_start",
        AREA,
        DEFAULT,
        F.col("revenue_exact").cast("double").alias("revenue"),
        "purchase_count",
        (F.col("reduction_minutes") / F.lit(60.0)).alias("reduction_duration"),
        "reduction_count",
        F.col("revenue_wow_exact").cast("double").alias("revenue_wow_variation"),
        "purchase_count_wow_variation",
        (F.col("reduction_minutes_wow") / F.lit(60.0)).alias("reduction_duration_wow_variation"),
        "reduction_count_wow_variation",
        *keep,
    )


def hourly_impact(grid: HourGrid, reductions: DataFrame, purchases: DataFrame) -> DataFrame:
    """The corrected hourly mart (columns :data:`MART_COLUMNS`) over deduplicated ``purchases``."""
    return format_mart(hourly_impact_exact(grid, reductions, purchases))


def hourly_impact_as_written(grid: HourGrid, reductions: DataFrame, staged_purchases: DataFrame) -> DataFrame:
    """As-written variant of the mart, computed without materialising its pairs.

    This variant pairs each hour with every covering event row and each of those with every purchase of
    the area in ``[h, h+1]``, then groups by (hour, area, default). Every event row in a group sees
    the same purchases, so the group's sums follow from per-(hour, area) purchase aggregates: revenue
    and count are multiplied by the number of event rows, and reduction duration and count by
    ``max(1, purchases)``. The weekly self-join pairs groups of the same area a week apart.
    """
    rows = reductions.select(
        AREA, DEFAULT, "event_duration", "is_radius_reduction",
        hour_index(nearest_hour("event_started_timestamp")).alias("_sh"),
        hour_index(nearest_hour("event_ended_timestamp")).alias("_eh"),
    )
    covered = explode_hours(rows, grid, F.col("_sh"), F.col("_eh")).drop("_sh", "_eh", "period_start")
    empty = grid.hours.join(covered.select(HOUR).distinct(), on=HOUR, how="left_anti").select(
        HOUR,
        F.lit(None).cast("string").alias(AREA),
        F.lit(None).cast("long").alias(DEFAULT),
        F.lit(None).cast("long").alias("event_duration"),
        F.lit(None).cast("int").alias("is_radius_reduction"),
    )
    pairs = covered.select(*empty.columns).unionByName(empty)

    p = point_hours(staged_purchases.where(F.col(AREA).isNotNull() & F.col("time_received").isNotNull()),
                    "time_received", closed="both")
    per_hour = p.groupBy(HOUR, AREA).agg(
        F.count(F.lit(1)).alias("_np"),
        F.count("purchase_id").alias("_ids"),
        F.sum(money("end_amount_with_vat_eur")).alias("_rev"),
    )
    j = pairs.join(per_hour, on=[HOUR, AREA], how="left")
    fan = F.greatest(F.coalesce(F.col("_np"), F.lit(0)), F.lit(1))
    groups = j.groupBy(HOUR, AREA, DEFAULT).agg(
        F.coalesce(F.sum("_rev"), F.lit(0).cast("decimal(28,2)")).alias("revenue_exact"),
        F.coalesce(F.sum("_ids"), F.lit(0)).cast("long").alias("purchase_count"),
        F.sum(F.when(F.col("is_radius_reduction") == 1, F.col("event_duration")).otherwise(0) * fan)
        .cast("long").alias("reduction_duration"),
        F.sum(F.col("is_radius_reduction") * fan).cast("long").alias("reduction_count"),
    )
    with_change = period_change(
        groups,
        AREA,
        HOUR,
        {
            "_rev_wow": "revenue_exact",
            "purchase_count_wow_variation": "purchase_count",
            "reduction_duration_wow_variation": "reduction_duration",
            "reduction_count_wow_variation": "reduction_count",
        },
        lag_hours=WEEK_HOURS,
    )
    out = with_change.join(grid.indexed(), on=HOUR, how="inner")
    return out.select(
        surrogate_key("period_start", AREA).alias("delivery_area_per_hour_id"),
        "period_start",
        AREA,
        DEFAULT,
        F.col("revenue_exact").cast("double").alias("revenue"),
        "purchase_count",
        "reduction_duration",
        "reduction_count",
        F.col("_rev_wow").cast("double").alias("revenue_wow_variation"),
        "purchase_count_wow_variation",
        "reduction_duration_wow_variation",
        "reduction_count_wow_variation",
    )


class MartInputs:
    """The cleaned inputs of the mart for one data folder."""

    def __init__(self, spark, tables_dir: str):
        raw = RawTables(spark, tables_dir)
        self.raw = raw
        self.grid = HourGrid(raw.hours)
        self.purchases = dedupe_purchases(raw.purchases)

    @cached_property
    def history(self) -> RadiusHistory:
        """Computed on first use: reports on purchases alone never read the radius log."""
        return RadiusHistory.from_raw(self.raw.radius_log)

    def _spread(self, reductions: DataFrame) -> DataFrame:
        return spread_intervals(materialize(reductions), self.grid, "event_started_timestamp", "event_ended_timestamp")

    @cached_property
    def _reductions(self) -> DataFrame:
        return self._spread(reduction_events(self.history))

    def reductions(self) -> DataFrame:
        return self._reductions

    def reductions_as_written(self) -> DataFrame:
        return self._spread(reduction_events_as_written(self.history))

    def impact_exact(self) -> DataFrame:
        return hourly_impact_exact(self.grid, self.reductions(), self.purchases, mart_tasks(self.grid, self.reductions()))

    def impact(self) -> DataFrame:
        return format_mart(self.impact_exact())


def hourly_impact_job(spark, tables_dir: str) -> DataFrame:
    return MartInputs(spark, tables_dir).impact()


def hourly_impact_as_written_job(spark, tables_dir: str) -> DataFrame:
    m = MartInputs(spark, tables_dir)
    staged = m.raw.purchases.drop("ingested_at")
    return hourly_impact_as_written(m.grid, m.reductions_as_written(), staged)


def hourly_revenue_job(spark, tables_dir: str) -> DataFrame:
    m = MartInputs(spark, tables_dir)
    return hourly_revenue(m.grid, m.purchases).select(
        "period_start", AREA, F.col("revenue_exact").cast("double").alias("revenue"), "purchase_count"
    )


def hourly_reductions_job(spark, tables_dir: str) -> DataFrame:
    m = MartInputs(spark, tables_dir)
    return hourly_reductions(m.grid, m.reductions()).select("period_start", AREA, "reduction_minutes", "reduction_count")


def hourly_coverage_job(spark, tables_dir: str) -> DataFrame:
    m = MartInputs(spark, tables_dir)
    return hourly_coverage(m.grid, m.reductions()).select(
        "period_start", AREA, DEFAULT, "event_started_timestamp", "is_frontfill"
    )
