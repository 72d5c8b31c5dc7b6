"""Default radius per area over time: the latest radius held for more than 24 hours.

A run that qualifies is the default from its own start, so a default can change back in time
once a run closes. Neighbouring runs with equal defaults stay separate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.functions import add_one_month, ntz_literal
from radiuslens.operators.runs import carry_baseline, collapse_runs, flag_changes
from radiuslens.plans.cleaning import AREA, RADIUS, TS, clean_radius_log
from radiuslens.session import materialize
from radiuslens.sources.tables import RawTables

DEFAULT = "default_delivery_radius"
MIN_MINUTES = 1440


class RadiusHistory:
    """Events and runs of a clean radius log, computed once and shared by the models."""

    def __init__(self, clean_log: DataFrame, min_minutes: int = MIN_MINUTES):
        self.clean_log = clean_log
        self.events = materialize(flag_changes(clean_log, AREA, TS, RADIUS))
        runs = collapse_runs(self.events, AREA, TS, RADIUS, min_minutes)
        self.runs = materialize(carry_baseline(runs, AREA, RADIUS, DEFAULT))

    @classmethod
    def from_raw(cls, raw_log: DataFrame) -> "RadiusHistory":
        return cls(clean_radius_log(raw_log))


def constant_runs(history: RadiusHistory) -> DataFrame:
    return history.runs.select(
        AREA,
        "run_ordinal",
        RADIUS,
        "run_start",
        "run_end",
        F.col("duration_minutes").cast("long").alias("duration_minutes"),
        "event_count",
        "qualifies",
    )


def default_radius(history: RadiusHistory, last_run_end=None) -> DataFrame:
    """One row per run: area, default, event_started and event_ended.

    The last run ends one month after the area's last event, or at ``last_run_end(last_event)``
    when a Column function is given (used to extend up to an explicit moment instead).
    """
    extend = last_run_end or add_one_month
    return history.runs.select(
        AREA,
        F.col(DEFAULT),
        F.col("run_start").alias("event_started"),
        F.coalesce(F.col("run_end"), extend(F.col("last_event"))).alias("event_ended"),
    )


def default_radius_as_written(history: RadiusHistory) -> DataFrame:
    """As-written variant: every last run stays open (NULL end), plus one detached frontfill row
    per area with a NULL start that ends one month after the start of the area's last run."""
    runs = history.runs
    rows = runs.select(AREA, DEFAULT, F.col("run_start").alias("event_started"), F.col("run_end").alias("event_ended"))
    frontfill = runs.where(F.col("run_end").isNull()).select(
        AREA,
        DEFAULT,
        F.lit(None).cast("timestamp_ntz").alias("event_started"),
        add_one_month(F.col("run_start")).alias("event_ended"),
    )
    return rows.unionByName(frontfill)


def frontfill_to_as_of(history: RadiusHistory, as_of: dt.datetime) -> DataFrame:
    """Default radius with each area's last run extended to the later of ``as_of`` and its last event."""
    moment = ntz_literal(as_of)
    return default_radius(history, last_run_end=lambda last: F.greatest(moment, last))


def default_radius_job(spark, tables_dir: str) -> DataFrame:
    return default_radius(RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log))


def default_radius_as_written_job(spark, tables_dir: str) -> DataFrame:
    return default_radius_as_written(RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log))


def constant_runs_job(spark, tables_dir: str) -> DataFrame:
    return constant_runs(RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log))


def frontfill_to_as_of_job(spark, tables_dir: str) -> DataFrame:
    history = RadiusHistory.from_raw(RawTables(spark, tables_dir).radius_log)
    return frontfill_to_as_of(history, dt.datetime(2025, 6, 1))
