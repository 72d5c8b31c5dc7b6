"""Streaming monitors of the radius log: drops below the default, and runs about to become the default.

Each micro-batch recomputes the areas it brings events for, from their whole history, and replaces
these areas' rows. Both results depend only on the rows that have arrived, never on how they were
dealt over batches; a late event can therefore also withdraw a row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.operators.sequence import day_bucket, with_neighbours
from radiuslens.plans.cleaning import AREA, RADIUS, TS
from radiuslens.plans.defaults import DEFAULT, MIN_MINUTES, RadiusHistory
from radiuslens.sources.store import TableStore
from radiuslens.streaming.jobs import radius_log_upsert_handler, run_stream

ALERTS = "reduction_alerts"
WATCHED = "watched_runs"
CLOCK = "newest_arrival"
WARNING_MINUTES = 240


# Area buckets of a table; a run rewrites the buckets of changed areas. Size it so that a bucket fills a file.
BUCKETS = 8


def area_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(AREA), F.lit(buckets)).cast("int")


def touched_buckets(areas: DataFrame, buckets: int) -> list[str]:
    return sorted(str(r[0]) for r in areas.select(area_bucket(buckets)).distinct().collect())


class AreaRows(NamedTuple):
    """New rows of the areas a run changes, and the buckets these areas lie in."""

    areas: DataFrame
    touched: list[str]
    rows: DataFrame


def replace_areas(store: TableStore, table: str, new: AreaRows) -> None:
    """Replace the rows of the changed areas; other areas keep theirs."""
    if store.exists(table):
        kept = store.read(table, new.touched).join(new.areas, AREA, "left_anti")
        store.replace_partitions(table, kept.unionByName(new.rows), new.touched)
    else:
        store.replace(table, new.rows, "bucket")


def runs_with_previous(history: RadiusHistory) -> DataFrame:
    """Each run with the radius before it and ``default_before``, the default in force when it began."""
    return with_neighbours(
        history.runs, [AREA], "run_ordinal", previous={"radius_before": RADIUS, "default_before": DEFAULT},
        bucket=day_bucket("run_start"),
    )


def drops_below_default(runs: DataFrame) -> DataFrame:
    """The events that took an area from its default or more to below it."""
    dropped = (F.col(RADIUS) < F.col("default_before")) & (F.col("radius_before") >= F.col("default_before"))
    return runs.where(dropped).select(
        AREA, F.col("run_start").alias(TS), RADIUS, "radius_before", F.col("default_before").alias(DEFAULT)
    )


def runs_nearing_default(runs: DataFrame, warning_minutes: int = WARNING_MINUTES) -> DataFrame:
    """Runs that last, or may yet last, until ``flagged_at``, ``warning_minutes`` before a full day,
    and whose radius is not the default already."""
    flagged_at = F.col("run_start") + F.expr(f"INTERVAL {MIN_MINUTES - warning_minutes} MINUTES")
    return runs.where(~F.col(RADIUS).eqNullSafe(F.col("default_before"))).select(
        AREA, RADIUS, "run_start", "run_end", "default_before", flagged_at.alias("flagged_at")
    ).where(F.col("run_end").isNull() | (F.col("run_end") >= F.col("flagged_at")))


def monitor_handler(store: TableStore, table: str, model: Callable[[DataFrame], DataFrame],
                    buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """Upsert arriving events, then replace the rows that ``model`` derives from the runs of their areas."""
    upsert = radius_log_upsert_handler(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        clock = batch.select("ingested_at")
        if store.exists(CLOCK):
            clock = clock.unionByName(store.read(CLOCK))
        store.replace(CLOCK, clock.agg(F.max("ingested_at").alias("ingested_at")))
        usable = F.col(AREA).isNotNull() & F.col(RADIUS).isNotNull() & F.col(TS).isNotNull()
        areas = batch.where(usable).select(AREA).distinct()
        touched = touched_buckets(areas, buckets)
        if touched:
            log = store.read("radius_log").join(areas, AREA, "left_semi").select(AREA, RADIUS, TS)
            rows = model(runs_with_previous(RadiusHistory(log))).withColumn("bucket", area_bucket(buckets))
            replace_areas(store, table, AreaRows(areas, touched, rows))

    return handle


def flagged_runs(store: TableStore) -> DataFrame:
    """Watched runs whose warning time has come by the newest arrival of any area, so that an area
    without new events is flagged too. ``run_end`` is NULL while a run is open."""
    clock = store.read(CLOCK).first()[0]
    return store.read(WATCHED).where(F.col("flagged_at") <= F.lit(clock).cast("timestamp_ntz")).drop("bucket")


def stream_reduction_alerts(spark, source_dir, schema, work: TableStore, checkpoint_dir, files_per_batch=None) -> DataFrame:
    run_stream(spark, source_dir, schema, checkpoint_dir, monitor_handler(work, ALERTS, drops_below_default), files_per_batch)
    return work.read(ALERTS).drop("bucket")


def stream_open_run_monitor(spark, source_dir, schema, work: TableStore, checkpoint_dir, files_per_batch=None) -> DataFrame:
    run_stream(spark, source_dir, schema, checkpoint_dir, monitor_handler(work, WATCHED, runs_nearing_default), files_per_batch)
    return flagged_runs(work)
