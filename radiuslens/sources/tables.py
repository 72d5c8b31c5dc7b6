"""Typed access to the five raw tables of a data folder.

Each reader names its schema explicitly, so a file written with another physical type fails
loudly instead of silently changing a column's meaning, and so Spark can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from radiuslens.functions import ntz_literal

RADIUS_LOG = "delivery_radius_log"
PURCHASES = "purchases"
PURCHASE_UPDATES = "purchase_updates"
LANDING_LINES = "landing_lines"
HOURS = "hourly_periods"

RADIUS_LOG_COLUMNS = ["delivery_area_id", "delivery_radius_meters", "event_started_timestamp"]
PURCHASE_COLUMNS = [
    "purchase_id",
    "time_received",
    "time_delivered",
    "end_amount_with_vat_eur",
    "dropoff_distance_straight_line_metres",
    "delivery_area_id",
]

SCHEMAS = {
    RADIUS_LOG: StructType(
        [
            StructField("delivery_area_id", StringType()),
            StructField("delivery_radius_meters", LongType()),
            StructField("event_started_timestamp", TimestampNTZType()),
            StructField("ingested_at", TimestampNTZType()),
        ]
    ),
    PURCHASES: StructType(
        [
            StructField("purchase_id", StringType()),
            StructField("time_received", TimestampNTZType()),
            StructField("time_delivered", TimestampNTZType()),
            StructField("end_amount_with_vat_eur", DoubleType()),
            StructField("dropoff_distance_straight_line_metres", IntegerType()),
            StructField("delivery_area_id", StringType()),
            StructField("ingested_at", TimestampNTZType()),
        ]
    ),
    PURCHASE_UPDATES: StructType(
        [
            StructField("purchase_id", StringType()),
            StructField("time_received", TimestampNTZType()),
            StructField("time_delivered", TimestampNTZType()),
            StructField("end_amount_with_vat_eur", DoubleType()),
            StructField("delivery_area_id", StringType()),
            StructField("tip_amount_eur", DoubleType()),
            StructField("updated_at", TimestampNTZType()),
        ]
    ),
    LANDING_LINES: StructType(
        [
            StructField("line_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line", StringType()),
        ]
    ),
    HOURS: StructType(
        [
            StructField("period_start", TimestampNTZType()),
            StructField("period_end", TimestampNTZType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class RawTables:
    """The raw tables of one data folder, read lazily; with ``arrived_before``, only the log rows and
    purchases that had arrived by then."""

    def __init__(self, spark: SparkSession, tables_dir: str, arrived_before: dt.datetime | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.arrived_before = arrived_before

    def _arrived(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.tables_dir, name)
        return rows if self.arrived_before is None else rows.where(F.col("ingested_at") < ntz_literal(self.arrived_before))

    @property
    def radius_log(self) -> DataFrame:
        return self._arrived(RADIUS_LOG)

    @property
    def purchases(self) -> DataFrame:
        return self._arrived(PURCHASES)

    @property
    def purchase_updates(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, PURCHASE_UPDATES)

    @property
    def landing_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LANDING_LINES)

    @property
    def hours(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, HOURS)
