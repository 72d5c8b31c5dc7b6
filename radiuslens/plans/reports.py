"""Reports over the change log, the default radius, reduction events and the hourly mart.

Each ``*_job(spark, tables_dir)`` reads the raw tables of ``tables_dir`` and returns the report as
a DataFrame; the functions without ``_job`` take already-built inputs so they compose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiuslens.functions import add_one_month, minutes_between, nearest_hour, ntz_literal, surrogate_key
from radiuslens.operators.asof import as_of_lookup
from radiuslens.operators.grid import HOUR, period_change_unique
from radiuslens.operators.sequence import with_neighbours, with_running_sum
from radiuslens.plans.cleaning import AREA, RADIUS, TS, clean_radius_log, dedupe_purchases
from radiuslens.plans.defaults import DEFAULT, RadiusHistory, default_radius
from radiuslens.plans.mart import MartInputs, hourly_reductions, hourly_revenue
from radiuslens.plans.reductions import events_with_defaults
from radiuslens.session import materialize
from radiuslens.sources.tables import RawTables

QUANTILE_ACCURACY = 10_000


def _history(spark, tables_dir: str) -> RadiusHistory:
    return RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log)


# ---------------------------------------------------------------- change log and runs


def radius_changes(history: RadiusHistory) -> DataFrame:
    return history.events.select(
        AREA, TS, RADIUS, F.col("previous_value").alias("previous_radius"), F.col("is_change").cast("int")
    )


def event_intervals(history: RadiusHistory) -> DataFrame:
    return history.events.select(
        AREA,
        RADIUS,
        F.col(TS).alias("event_start"),
        F.col("next_ts").alias("event_end"),
        minutes_between(TS, "next_ts").alias("duration_minutes"),
    )


def latest_event_per_area(clean_log: DataFrame) -> DataFrame:
    return clean_log.groupBy(AREA).agg(
        F.max_by(RADIUS, TS).alias(RADIUS), F.max(TS).alias(TS), F.count(F.lit(1)).alias("event_count")
    )


def run_length_stats(history: RadiusHistory) -> DataFrame:
    closed = history.runs.where(F.col("run_end").isNotNull())
    return closed.groupBy(AREA).agg(
        F.count(F.lit(1)).alias("closed_runs"),
        F.count(F.when(F.col("qualifies"), 1)).alias("qualifying_runs"),
        F.min("duration_minutes").cast("long").alias("min_minutes"),
        F.max("duration_minutes").cast("long").alias("max_minutes"),
        F.sum("duration_minutes").cast("long").alias("total_minutes"),
    ).withColumn("mean_minutes", F.col("total_minutes") / F.col("closed_runs"))


def _previous_run(history: RadiusHistory) -> DataFrame:
    """Runs with the previous run's default, found by an equi-join on (area, ordinal - 1)."""
    runs = history.runs
    prev = runs.select(
        F.col(AREA).alias("_a"), (F.col("run_ordinal") + 1).alias("_o"), F.col(DEFAULT).alias("previous_default")
    )
    return runs.join(prev, (runs[AREA] == prev["_a"]) & (runs["run_ordinal"] == prev["_o"]), "left").drop("_a", "_o")


def default_radius_changes(history: RadiusHistory) -> DataFrame:
    runs = _previous_run(history)
    changed = F.col(DEFAULT).isNotNull() & (
        F.col("previous_default").isNull() | (F.col("previous_default") != F.col(DEFAULT))
    )
    return runs.where(changed).select(
        AREA, F.col("run_start").alias("changed_at"), "previous_default", F.col(DEFAULT).alias("new_default")
    )


def long_reductions_promoted(history: RadiusHistory) -> DataFrame:
    runs = _previous_run(history)
    promoted = F.col("qualifies") & F.col("previous_default").isNotNull() & (F.col(RADIUS) < F.col("previous_default"))
    return runs.where(promoted).select(
        AREA, "run_start", "run_end", RADIUS, "previous_default", F.col("duration_minutes").cast("long")
    )


def radius_time_share(history: RadiusHistory) -> DataFrame:
    iv = event_intervals(history).where(F.col("event_end").isNotNull())
    per_radius = iv.groupBy(AREA, RADIUS).agg(F.sum("duration_minutes").cast("long").alias("minutes"))
    totals = per_radius.groupBy(AREA).agg(F.sum("minutes").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("minutes") / F.col("_total"))
    return per_radius.join(totals, AREA).select(AREA, RADIUS, "minutes", share.alias("share"))


def approx_run_duration_quantiles(history: RadiusHistory) -> DataFrame:
    """p50/p90/p99 of closed run lengths per area from a mergeable quantile sketch, so an area with
    a large share of all runs is summarised in partial aggregates instead of sorted in one task."""
    closed = history.runs.where(F.col("run_end").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = closed.groupBy(AREA).agg(F.count(F.lit(1)).alias("closed_runs"), q.alias("_q"))
    return agg.select(
        AREA,
        "closed_runs",
        F.col("_q")[0].cast("long").alias("p50_minutes"),
        F.col("_q")[1].cast("long").alias("p90_minutes"),
        F.col("_q")[2].cast("long").alias("p99_minutes"),
    )


def reduction_periods(history: RadiusHistory) -> DataFrame:
    """Merge consecutive flagged events (each starts where the previous ended) into periods."""
    ev = events_with_defaults(history).select(AREA, TS, "next_ts", "is_radius_reduction")
    ev = ev.withColumn("_red", F.coalesce(F.col("is_radius_reduction") == 1, F.lit(False)))
    ev = with_neighbours(ev, [AREA], TS, previous={"_prev_red": "_red"})
    ev = ev.withColumn(
        "_starts", F.when(F.col("_red") & ~F.coalesce(F.col("_prev_red"), F.lit(False)), 1).otherwise(0)
    )
    ev = with_running_sum(ev, [AREA], TS, "_starts", "_period")
    periods = ev.where(F.col("_red")).groupBy(AREA, "_period").agg(
        F.min(TS).alias("period_start"),
        F.max_by("next_ts", TS).alias("period_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return periods.select(
        AREA, "period_start", "period_end", "event_count",
        minutes_between("period_start", "period_end").alias("duration_minutes"),
    )


def open_runs_near_threshold(clean_log: DataFrame, as_of: dt.datetime, window_minutes: int = 240) -> DataFrame:
    """Areas whose last run, as seen at ``as_of``, is within ``window_minutes`` of becoming the default."""
    moment = ntz_literal(as_of)
    history = RadiusHistory(clean_log.where(F.col(TS) <= moment))
    last = history.runs.where(F.col("run_end").isNull())
    last = last.withColumn("age_minutes", minutes_between(F.col("run_start"), moment))
    near = (F.col("age_minutes") >= 1440 - window_minutes) & (F.col("age_minutes") <= 1440)
    differs = F.col(DEFAULT).isNull() | (F.col(RADIUS) != F.col(DEFAULT))
    return last.where(near & differs).select(
        AREA, RADIUS, "run_start", "age_minutes", F.col(DEFAULT).alias("default_in_force"),
        (F.lit(1441) - F.col("age_minutes")).alias("minutes_to_default"),
    )


def default_radius_as_of(history: RadiusHistory, as_of: dt.datetime) -> DataFrame:
    moment = ntz_literal(as_of)
    current = history.clean_log.where(F.col(TS) <= moment).groupBy(AREA).agg(
        F.max_by(RADIUS, TS).alias("current_radius")
    )
    d = default_radius(history)
    in_force = d.where((F.col("event_started") <= moment) & (moment < F.col("event_ended"))).select(
        AREA, F.col(DEFAULT).alias("default_radius")
    )
    out = current.join(in_force, AREA, "left")
    return out.select(AREA, "current_radius", "default_radius",
                      (F.col("current_radius") < F.col("default_radius")).cast("int").alias("is_reduced"))


# ---------------------------------------------------------------- purchases against the log


def _event_states(history: RadiusHistory) -> DataFrame:
    """Per event: its radius, run default, end, and how far its run's default and its own
    reduction state reach (the last event reaches one month, as the frontfill does)."""
    ev = events_with_defaults(history)
    run_end = history.runs.select(AREA, "run_ordinal", F.coalesce("run_end", add_one_month("last_event")).alias("run_until"))
    ev = ev.join(run_end, [AREA, "run_ordinal"], "left")
    return ev.select(
        AREA, TS, RADIUS, DEFAULT, "next_ts", "is_radius_reduction", "run_until",
        F.coalesce(F.col("next_ts"), add_one_month(TS)).alias("covered_until"),
    )


def purchases_against_log(history: RadiusHistory, purchases: DataFrame) -> DataFrame:
    """Purchases with the latest event at or before their receipt as struct ``ev``.

    The lookup reads its points more than once, so the purchases are computed and written first.
    """
    return as_of_lookup(
        materialize(purchases), _event_states(history), AREA, "time_received", TS,
        [RADIUS, DEFAULT, "next_ts", "is_radius_reduction", "run_until", "covered_until"], out="ev",
    )


def purchases_with_radius(history: RadiusHistory, purchases: DataFrame) -> DataFrame:
    p = purchases.where(F.col(AREA).isNotNull()).select(
        "purchase_id", "time_received", "end_amount_with_vat_eur", AREA
    )
    j = purchases_against_log(history, p)
    default_at = F.when(F.col("time_received") < F.col("ev.run_until"), F.col(f"ev.{DEFAULT}"))
    out = j.select(
        "purchase_id", "time_received", "end_amount_with_vat_eur", AREA,
        F.col(f"ev.{RADIUS}").alias("radius_at_receipt"), default_at.alias("default_at_receipt"),
    )
    return out.withColumn("is_reduced", (F.col("radius_at_receipt") < F.col("default_at_receipt")).cast("int"))


def revenue_during_reductions(history: RadiusHistory, purchases: DataFrame) -> DataFrame:
    p = purchases.where(F.col(AREA).isNotNull()).select("purchase_id", "time_received", "end_amount_with_vat_eur", AREA)
    j = purchases_against_log(history, p)
    inside = F.col("ev").isNotNull() & (F.col("time_received") < F.col("ev.covered_until"))
    reduced = F.col("ev.next_ts").isNotNull() & (F.col("ev.is_radius_reduction") == 1)
    state = F.when(~F.coalesce(inside, F.lit(False)), "uncovered").when(reduced, "reduced").otherwise("normal")
    return j.withColumn("state", state).groupBy(AREA, "state").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum(F.coalesce(F.col("end_amount_with_vat_eur").cast("decimal(18,2)"), F.lit(0))).cast("double").alias("revenue"),
    )


# ---------------------------------------------------------------- hour grid reports


def week_over_week(revenue: DataFrame) -> DataFrame:
    """Weekly change per (hour, area) of hourly revenue rows (``hour_idx``, ``revenue_exact``)."""
    ch = period_change_unique(
        revenue.select(HOUR, AREA, "period_start", "revenue_exact", "purchase_count"), AREA, HOUR,
        {"_rev_wow": "revenue_exact", "purchase_count_wow_variation": "purchase_count"}, lag_hours=168,
    )
    return ch.select("period_start", AREA, F.col("_rev_wow").cast("double").alias("revenue_wow_variation"),
                     "purchase_count_wow_variation")


def daily_area_summary(mart_exact: DataFrame) -> DataFrame:
    rows = mart_exact.where(F.col(AREA).isNotNull())
    return rows.groupBy(AREA, F.to_date("period_start").alias("day")).agg(
        F.sum("revenue_exact").cast("double").alias("revenue"),
        F.sum("purchase_count").cast("long").alias("purchase_count"),
        (F.sum("reduction_minutes") / F.lit(60.0)).alias("reduction_hours"),
        F.count(F.when(F.col("reduction_count") > 0, 1)).alias("reduced_hours"),
        F.count(F.lit(1)).alias("covered_hours"),
    )


def reduction_revenue_impact(mart_exact: DataFrame) -> DataFrame:
    rows = mart_exact.where(F.col(AREA).isNotNull() & (F.col("reduction_count") > 0))
    return rows.groupBy(AREA).agg(
        F.count(F.lit(1)).alias("reduced_hours"),
        F.sum("revenue_exact").cast("double").alias("revenue"),
        F.count("revenue_wow_exact").alias("compared_hours"),
        F.sum("revenue_wow_exact").cast("double").alias("revenue_wow_sum"),
        (F.sum("reduction_minutes") / F.lit(60.0)).alias("reduction_hours"),
    )


def approx_hourly_revenue_quantiles(mart_exact: DataFrame) -> DataFrame:
    rows = mart_exact.where(F.col(AREA).isNotNull()).withColumn("_rev", F.col("revenue_exact").cast("double"))
    q = F.percentile_approx("_rev", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = rows.groupBy(F.to_date("period_start").alias("day")).agg(F.count(F.lit(1)).alias("area_hours"), q.alias("_q"))
    return agg.select("day", "area_hours", F.col("_q")[0].alias("p50_revenue"), F.col("_q")[1].alias("p95_revenue"))


def approx_active_areas_per_day(purchases: DataFrame) -> DataFrame:
    """Purchases and distinct active areas per day of receipt.

    The distinct count is exact: (day, area) pairs are collapsed in the map-side partial
    aggregate, and their number is bounded by days times areas however many purchases arrive, so
    the exact answer costs no more than a sketch here and needs no error allowance.
    """
    p = purchases.where(F.col(AREA).isNotNull() & F.col("time_received").isNotNull())
    pairs = p.groupBy(F.to_date("time_received").alias("day"), AREA).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("day").agg(
        F.sum("_n").cast("long").alias("purchase_count"), F.count(F.lit(1)).alias("active_areas")
    )


def reductions_by_hour_of_day(reductions_per_hour: DataFrame) -> DataFrame:
    r = reductions_per_hour.select(
        (F.weekday("period_start") + 1).alias("weekday"), F.hour("period_start").alias("hour_of_day"),
        AREA, "reduction_minutes",
    )
    return r.groupBy("weekday", "hour_of_day").agg(
        F.sum("reduction_minutes").cast("long").alias("reduction_minutes"),
        F.count(F.lit(1)).alias("area_hours"),
        F.count_distinct(AREA).alias("areas"),
    )


def top_areas_by_reduction_time(reductions_per_hour: DataFrame, n: int = 10) -> DataFrame:
    totals = reductions_per_hour.groupBy(AREA).agg(F.sum("reduction_minutes").cast("long").alias("total_reduction_minutes"))
    top = totals.orderBy(F.desc("total_reduction_minutes"), F.asc(AREA)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_reduction_minutes"), F.asc(AREA)))
    return top.select(rank.cast("int").alias("rank"), AREA, "total_reduction_minutes")


# ---------------------------------------------------------------- scalar functions over the tables


def nearest_hour_table(raw_log: DataFrame) -> DataFrame:
    ts = raw_log.where(F.col(TS).isNotNull()).select(TS).distinct()
    return ts.select(TS, nearest_hour(TS).alias("rounded"))


def minutes_between_table(raw_purchases: DataFrame) -> DataFrame:
    pairs = raw_purchases.where(F.col("time_received").isNotNull() & F.col("time_delivered").isNotNull())
    pairs = pairs.select("time_received", "time_delivered").distinct()
    return pairs.withColumn("minutes", minutes_between("time_received", "time_delivered"))


def add_one_month_table(raw_log: DataFrame) -> DataFrame:
    ts = raw_log.where(F.col(TS).isNotNull()).select(TS).distinct()
    return ts.select(TS, add_one_month(TS).alias("plus_one_month"))


def surrogate_keys_table(raw_log: DataFrame) -> DataFrame:
    pairs = raw_log.select(AREA, TS).distinct()
    return pairs.withColumn("delivery_radius_event_id", surrogate_key(AREA, TS))


# ---------------------------------------------------------------- jobs


def radius_changes_job(spark, tables_dir):
    return radius_changes(_history(spark, tables_dir))


def event_intervals_job(spark, tables_dir):
    return event_intervals(_history(spark, tables_dir))


def latest_event_per_area_job(spark, tables_dir):
    return latest_event_per_area(clean_radius_log(RawTables(spark, tables_dir).radius_log))


def run_length_stats_job(spark, tables_dir):
    return run_length_stats(_history(spark, tables_dir))


def default_radius_changes_job(spark, tables_dir):
    return default_radius_changes(_history(spark, tables_dir))


def long_reductions_promoted_job(spark, tables_dir):
    return long_reductions_promoted(_history(spark, tables_dir))


def radius_time_share_job(spark, tables_dir):
    return radius_time_share(_history(spark, tables_dir))


def approx_run_duration_quantiles_job(spark, tables_dir):
    return approx_run_duration_quantiles(_history(spark, tables_dir))


def reduction_periods_job(spark, tables_dir):
    return reduction_periods(_history(spark, tables_dir))


def open_runs_near_threshold_job(spark, tables_dir):
    clean = clean_radius_log(RawTables(spark, tables_dir).radius_log)
    return open_runs_near_threshold(clean, dt.datetime(2025, 5, 15, 12, 0), 240)


def default_radius_as_of_job(spark, tables_dir):
    return default_radius_as_of(_history(spark, tables_dir), dt.datetime(2025, 4, 15, 12, 0))


def purchases_with_radius_job(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    return purchases_with_radius(RadiusHistory.from_raw(raw.radius_log), dedupe_purchases(raw.purchases))


def revenue_during_reductions_job(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    return revenue_during_reductions(RadiusHistory.from_raw(raw.radius_log), dedupe_purchases(raw.purchases))


def week_over_week_job(spark, tables_dir):
    m = MartInputs(spark, tables_dir)
    return week_over_week(hourly_revenue(m.grid, m.purchases))


def purchase_buckets_closed_job(spark, tables_dir):
    m = MartInputs(spark, tables_dir)
    r = hourly_revenue(m.grid, m.purchases, closed="both")
    return r.select("period_start", AREA, "purchase_count", F.col("revenue_exact").cast("double").alias("revenue"))


def revenue_by_delivery_hour_job(spark, tables_dir):
    m = MartInputs(spark, tables_dir)
    r = hourly_revenue(m.grid, m.purchases, ts="time_delivered")
    return r.select("period_start", AREA, F.col("revenue_exact").cast("double").alias("revenue"), "purchase_count")


def daily_area_summary_job(spark, tables_dir):
    return daily_area_summary(MartInputs(spark, tables_dir).impact_exact())


def reduction_revenue_impact_job(spark, tables_dir):
    return reduction_revenue_impact(MartInputs(spark, tables_dir).impact_exact())


def approx_hourly_revenue_quantiles_job(spark, tables_dir):
    return approx_hourly_revenue_quantiles(MartInputs(spark, tables_dir).impact_exact())


def approx_active_areas_per_day_job(spark, tables_dir):
    return approx_active_areas_per_day(dedupe_purchases(RawTables(spark, tables_dir).purchases))


def reductions_by_hour_of_day_job(spark, tables_dir):
    m = MartInputs(spark, tables_dir)
    return reductions_by_hour_of_day(hourly_reductions(m.grid, m.reductions()))


def top_areas_by_reduction_time_job(spark, tables_dir):
    m = MartInputs(spark, tables_dir)
    return top_areas_by_reduction_time(hourly_reductions(m.grid, m.reductions()))


def nearest_hour_job(spark, tables_dir):
    return nearest_hour_table(RawTables(spark, tables_dir).radius_log)


def minutes_between_job(spark, tables_dir):
    return minutes_between_table(RawTables(spark, tables_dir).purchases)


def add_one_month_job(spark, tables_dir):
    return add_one_month_table(RawTables(spark, tables_dir).radius_log)


def surrogate_keys_job(spark, tables_dir):
    return surrogate_keys_table(RawTables(spark, tables_dir).radius_log)
