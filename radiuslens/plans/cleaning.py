"""Cleaning the raw inputs: the usable radius log and one current version of each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.operators.sequence import latest_per_key
from radiuslens.sources.tables import PURCHASE_COLUMNS, RADIUS_LOG_COLUMNS, RawTables

AREA, RADIUS, TS = RADIUS_LOG_COLUMNS

# Which version of a purchase wins: latest ingestion, then larger amount, later receipt, later
# delivery (NULLs lowest), then the remaining columns so the choice is deterministic.
PURCHASE_ORDERING = [
    "ingested_at",
    "end_amount_with_vat_eur",
    "time_received",
    "time_delivered",
    "dropoff_distance_straight_line_metres",
    AREA,
]


def radius_log_rejects(raw_log: DataFrame) -> DataFrame:
    """Raw log rows set aside by :func:`clean_radius_log`, each with the first failing reason."""
    reason = (
        F.when(F.col(AREA).isNull(), "null_area")
        .when(F.col(RADIUS).isNull(), "null_radius")
        .when(F.col(TS).isNull(), "null_time")
    )
    return raw_log.withColumn("reason", reason).where(F.col("reason").isNotNull())


def clean_radius_log(raw_log: DataFrame) -> DataFrame:
    """One row per (area, time) with non-NULL area, radius and time, keeping the smallest radius.

    Ids compare exactly and are output unchanged; exact repeats collapse in the map-side partial
    aggregate, so a log whose hottest rows recur many times shrinks before the shuffle.
    """
    usable = raw_log.where(F.col(AREA).isNotNull() & F.col(RADIUS).isNotNull() & F.col(TS).isNotNull())
    return usable.groupBy(AREA, TS).agg(F.min(RADIUS).alias(RADIUS)).select(AREA, RADIUS, TS)


def purchase_rejects(raw_purchases: DataFrame) -> DataFrame:
    return raw_purchases.where(F.col("purchase_id").isNull()).withColumn("reason", F.lit("null_purchase_id"))


def dedupe_purchases(raw_purchases: DataFrame) -> DataFrame:
    """One row per non-NULL purchase id: its latest ingested version, all seven columns as stored.

    Few purchases have a second version, so rows are shuffled as they are read: combining versions before
    that would sort all that a task reads, in memory that grows with the files.
    """
    cols = PURCHASE_COLUMNS + ["ingested_at"]
    rows = raw_purchases.where(F.col("purchase_id").isNotNull()).select(*cols)
    return latest_per_key(rows.repartition("purchase_id"), ["purchase_id"], PURCHASE_ORDERING)


def clean_radius_log_job(spark, tables_dir: str) -> DataFrame:
    return clean_radius_log(RawTables(spark, tables_dir).radius_log)


def dedupe_purchases_job(spark, tables_dir: str) -> DataFrame:
    return dedupe_purchases(RawTables(spark, tables_dir).purchases)
