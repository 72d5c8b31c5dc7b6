"""Reduction events: every radius-log event with its default radius, duration and reduction flag.

Each event belongs to exactly one run, and the run's default is the default in force for the
whole event, so events find their default by an equi-join on (area, run ordinal) rather than by
an interval-containment join. One frontfill row per area extends the area's last state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.functions import add_one_month, minutes_between
from radiuslens.plans.cleaning import AREA, RADIUS, TS
from radiuslens.plans.defaults import DEFAULT, RadiusHistory
from radiuslens.sources.tables import RawTables

REDUCTION_COLUMNS = [
    AREA,
    DEFAULT,
    "event_started_timestamp",
    "event_ended_timestamp",
    "event_duration",
    "is_radius_reduction",
    "is_frontfill",
]


def below_baseline(value, baseline):
    """1 when ``value`` is below ``baseline``, 0 at or above, NULL when either is NULL."""
    return (F.col(value) < F.col(baseline)).cast("int")


def events_with_defaults(history: RadiusHistory) -> DataFrame:
    """Events with their run's default: area, radius, start, end, duration_minutes, default, flag."""
    run_defaults = history.runs.select(AREA, "run_ordinal", DEFAULT, F.col("run_end").alias("_run_end"))
    ev = history.events.select(AREA, RADIUS, TS, "next_ts", "run_ordinal").join(
        run_defaults, on=[AREA, "run_ordinal"], how="left"
    )
    return ev.withColumn("duration_minutes", minutes_between(TS, "next_ts")).withColumn(
        "is_radius_reduction", below_baseline(RADIUS, DEFAULT)
    )


def reduction_events(history: RadiusHistory) -> DataFrame:
    """One row per event plus one frontfill row per area (see module docstring).

    Duration is in hours (minutes between start and end over 60). The frontfill row starts at the
    area's last event, ends one month later, carries the last run's default and is never a
    reduction.
    """
    ev = events_with_defaults(history).select(
        AREA,
        DEFAULT,
        F.col(TS).alias("event_started_timestamp"),
        F.col("next_ts").alias("event_ended_timestamp"),
        (F.col("duration_minutes") / F.lit(60.0)).alias("event_duration"),
        "is_radius_reduction",
        F.lit(False).alias("is_frontfill"),
    )
    filler = history.runs.where(F.col("run_end").isNull()).select(
        AREA,
        DEFAULT,
        F.col("last_event").alias("event_started_timestamp"),
        add_one_month(F.col("last_event")).alias("event_ended_timestamp"),
        F.lit(0.0).alias("event_duration"),
        F.lit(0).alias("is_radius_reduction"),
        F.lit(True).alias("is_frontfill"),
    )
    return ev.unionByName(filler)


def reduction_events_as_written(history: RadiusHistory) -> DataFrame:
    """As-written variant of the reduction events.

    An event matches a default row only when that row's closed interval contains the event's, so
    events of each area's open last run (and the last event) get no default. Durations are whole
    minutes divided by 24. The filler copies the event with the latest matched run start (latest
    event among those, or the area's latest event when nothing matched) and runs from that event's
    end to one month after its start.
    """
    ev = events_with_defaults(history)
    matched = F.col("_run_end").isNotNull() & F.col("next_ts").isNotNull()
    ev = ev.withColumn(DEFAULT, F.when(matched, F.col(DEFAULT))).withColumn(
        "_match_start", F.when(matched, F.col(TS))
    )
    ev = ev.withColumn("is_radius_reduction", below_baseline(RADIUS, DEFAULT))
    rows = ev.select(
        AREA,
        DEFAULT,
        F.col(TS).alias("event_started_timestamp"),
        F.col("next_ts").alias("event_ended_timestamp"),
        F.floor(F.col("duration_minutes") / 24).cast("long").alias("event_duration"),
        "is_radius_reduction",
        F.lit(False).alias("is_frontfill"),
    )
    # The matched run's start orders first; the run of a matched event starts at or before it, and
    # later matched runs contain later events, so (matched, event start) orders the same way.
    pick = ev.groupBy(AREA).agg(
        F.max(F.struct(F.col("_match_start").isNotNull().alias("m"), F.col(TS).alias("t"), "next_ts", DEFAULT)).alias("p")
    )
    filler = pick.select(
        AREA,
        F.col("p")[DEFAULT].alias(DEFAULT),
        F.col("p")["next_ts"].alias("event_started_timestamp"),
        add_one_month(F.col("p")["t"]).alias("event_ended_timestamp"),
        F.lit(0).cast("long").alias("event_duration"),
        F.lit(0).alias("is_radius_reduction"),
        F.lit(True).alias("is_frontfill"),
    )
    return rows.unionByName(filler)


def reduction_events_job(spark, tables_dir: str) -> DataFrame:
    return reduction_events(RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log))


def reduction_events_as_written_job(spark, tables_dir: str) -> DataFrame:
    return reduction_events_as_written(RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log))
