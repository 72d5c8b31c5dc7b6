"""Streaming jobs over folders of arriving Parquet files.

Each job reads its source folder with the file stream source (which records consumed files in the
checkpoint), and applies every micro-batch with ``foreachBatch``. Batch handlers are idempotent —
an upsert keeps the larger version of a key, appends skip files already recorded — so a batch
replayed after a failure or restart changes nothing, and results do not depend on batch sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiuslens.functions import hour_index, ntz_literal, surrogate_key
from radiuslens.operators.grid import HOUR
from radiuslens.operators.sequence import latest_per_key
from radiuslens.plans.cleaning import AREA, PURCHASE_ORDERING, RADIUS, TS
from radiuslens.sources import landing
from radiuslens.sources.store import TableStore
from radiuslens.sources.tables import PURCHASE_COLUMNS

EVENT_ID = "delivery_radius_event_id"
LATENESS_HOURS = 48


def run_stream(spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str,
               handle: Callable[[DataFrame, int], None], files_per_batch: int | None = None) -> None:
    """Process every file now in ``source_dir`` in micro-batches and stop (``availableNow``).

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def touched_partitions(store: TableStore, table: str, batch: DataFrame, key: Sequence[str], partition_col: str,
                       partition_may_move: bool = True) -> list[str]:
    """The partitions that an upsert of ``batch`` rewrites: those of the arriving rows and, when a key's
    partition may move, of its stored version."""
    homes = batch.select(partition_col)
    if partition_may_move and store.exists(table):
        stored = store.read(table).select(*key, partition_col)
        homes = homes.union(stored.join(batch.select(*key), list(key), "left_semi").select(partition_col))
    return sorted("null" if r[0] is None else str(r[0]) for r in homes.distinct().collect())


def upsert_latest(store: TableStore, table: str, batch: DataFrame, key: Sequence[str],
                  ordering: Sequence[str | Column], partition_col: str, partition_may_move: bool = True,
                  touched: list[str] | None = None) -> list[str]:
    """Upsert ``batch`` keeping, per key, the larger of the stored and arriving versions by
    ``ordering``; applying the same rows twice leaves the table unchanged. Returns the partitions
    rewritten; ``touched`` gives them where :func:`touched_partitions` has found them before."""
    if not store.exists(table):
        store.replace(table, latest_per_key(batch, list(key), list(ordering)), partition_col)
        return store.partitions(table)
    if touched is None:
        touched = touched_partitions(store, table, batch, key, partition_col, partition_may_move)
    if touched:
        candidates = store.read(table, touched).unionByName(batch)
        store.replace_partitions(table, latest_per_key(candidates, list(key), list(ordering)), touched)
    return touched


# ---------------------------------------------------------------- keyed upserts


def purchases_upsert_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("purchase_id").isNotNull()).select(*PURCHASE_COLUMNS, "ingested_at")
        rows = rows.withColumn("received_day", F.to_date("time_received"))
        store.append("purchases_set_aside", batch.where(F.col("purchase_id").isNull()).withColumn("batch_id", F.lit(batch_id)), f"batch-{batch_id}")
        upsert_latest(store, "purchases", rows, ["purchase_id"], PURCHASE_ORDERING, "received_day")

    return handle


def radius_log_upsert_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        complete = F.col(AREA).isNotNull() & F.col(RADIUS).isNotNull() & F.col(TS).isNotNull()
        store.append("radius_log_quarantine", batch.where(~complete).withColumn("batch_id", F.lit(batch_id)), f"batch-{batch_id}")
        rows = batch.where(complete).select(
            surrogate_key(AREA, TS).alias(EVENT_ID), AREA, RADIUS, TS, "ingested_at", F.to_date(TS).alias("event_day")
        )
        # Latest arrival wins; at equal arrival the smaller radius wins.
        upsert_latest(store, "radius_log", rows, [EVENT_ID], [F.col("ingested_at"), -F.col(RADIUS)], "event_day",
                      partition_may_move=False)

    return handle


def stream_purchases_upsert(spark, source_dir, schema, work: TableStore, checkpoint_dir, files_per_batch=None) -> DataFrame:
    run_stream(spark, source_dir, schema, checkpoint_dir, purchases_upsert_handler(work), files_per_batch)
    return work.read("purchases").select(*PURCHASE_COLUMNS)


def stream_radius_log_upsert(spark, source_dir, schema, work: TableStore, checkpoint_dir, files_per_batch=None) -> DataFrame:
    run_stream(spark, source_dir, schema, checkpoint_dir, radius_log_upsert_handler(work), files_per_batch)
    return work.read("radius_log").select(EVENT_ID, AREA, RADIUS, TS)


# ---------------------------------------------------------------- hourly revenue with a lateness bound


def _received_hour() -> Column:
    return F.to_date("time_received").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("time_received"))


def _hourly(counted: DataFrame) -> DataFrame:
    rows = counted.groupBy(hour_index("time_received").alias(HOUR), AREA).agg(
        F.min(_received_hour()).alias("period_start"),
        F.sum(F.coalesce(F.col("end_amount_with_vat_eur").cast("decimal(18,2)"), F.lit(0))).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
    )
    return rows.withColumn("day", F.to_date("period_start")).drop(HOUR)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What must be added to each hour of ``old`` to give ``new``."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    return signed.groupBy("period_start", AREA).agg(
        F.sum(F.col("_sign") * F.col("revenue").cast("decimal(18,2)")).cast("double").alias("revenue_change"),
        F.sum(F.col("_sign") * F.col("purchase_count")).alias("purchase_count_change"),
    ).where("revenue_change <> 0 OR purchase_count_change <> 0")


def hourly_revenue_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    """Count a purchase version for hour ``h`` only if it arrived within 48 hours after the hour
    ended; keep the latest counted version per id, and re-aggregate the days it touched.

    An hour is final once the newest arrival is 49 hours past its start. It is then written to
    ``final_hourly_revenue``, once. A purchase that later moves out of a final hour gives a row in
    ``revenue_corrections``: what to add to the published figures. ``hourly_revenue`` holds every
    hour as it stands, open ones too.

    A batch first records the days it touches and the newest arrival in ``revenue_batches``, and
    writes its corrections before it changes the hours, so a batch repeated after a stop goes on
    where it ended.
    """
    bound = F.expr(f"INTERVAL {LATENESS_HOURS + 1} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        counted = batch.where(
            F.col("purchase_id").isNotNull() & F.col(AREA).isNotNull() & F.col("time_received").isNotNull()
            & (F.col("ingested_at") < _received_hour() + bound)
        ).select(*PURCHASE_COLUMNS, "ingested_at").withColumn("received_day", F.to_date("time_received"))

        earlier = [b for b in store.partitions("revenue_batches") if b != label]
        before = store.read("revenue_batches", earlier).agg(F.max("newest_arrival")).first()[0] if earlier else None
        if label not in store.partitions("revenue_batches"):
            days = touched_partitions(store, "counted", counted, ["purchase_id"], "received_day")
            newest = batch.agg(F.max("ingested_at")).first()[0]
            newest = max((t for t in (before, newest) if t is not None), default=None)
            store.append("revenue_batches", store.spark.createDataFrame([(days, newest)], "days array<string>, newest_arrival timestamp_ntz"), label)
        days, newest = store.read("revenue_batches", [label]).first()

        if days:
            upsert_latest(store, "counted", counted, ["purchase_id"], PURCHASE_ORDERING, "received_day", touched=days)
            hourly = _hourly(store.read("counted", days))
            if not store.exists("hourly_revenue"):
                store.replace("hourly_revenue", hourly, "day")
            else:
                if before is not None and label not in store.partitions("revenue_corrections"):
                    was_final = F.col("period_start") + bound <= ntz_literal(before)
                    store.append("revenue_corrections", _changes(store.read("hourly_revenue", days).where(was_final), hourly.where(was_final)), label)
                store.replace_partitions("hourly_revenue", hourly, days)
        if newest is not None and newest != before and store.exists("hourly_revenue"):
            now_final = F.col("period_start") + bound <= ntz_literal(newest)
            hours = store.read("hourly_revenue")
            if before is not None:
                first = before - dt.timedelta(hours=LATENESS_HOURS + 1)
                hours = store.snapshot("hourly_revenue").since(first.date()).where(F.col("period_start") > ntz_literal(first))
            store.append("final_hourly_revenue", hours.where(now_final).drop("day"), label)

    return handle


def stream_hourly_revenue(spark, source_dir, schema, work: TableStore, checkpoint_dir, files_per_batch=None) -> DataFrame:
    run_stream(spark, source_dir, schema, checkpoint_dir, hourly_revenue_handler(work), files_per_batch)
    return work.read("hourly_revenue").select("period_start", AREA, "revenue", "purchase_count")


# ---------------------------------------------------------------- CSV drops


def landing_handler(store: TableStore) -> Callable[[DataFrame, int], None]:
    """Parse whole files of drop lines; files already recorded in ``processed_files`` are skipped,
    so a file offered again is taken once, in the same batch too. All rows are written under the
    batch's label: a batch replayed after a stop replaces what it had written."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        lines = batch.dropDuplicates(["file_name", "line_no"])
        earlier = [p for p in store.partitions("processed_files") if p != label]
        if earlier:
            lines = lines.join(store.read("processed_files", earlier), "file_name", "left_anti")
        for kind, prefix, fields in (
            ("radius_log", landing.RADIUS_LOG_PREFIX, landing.RADIUS_LOG_FIELDS),
            ("purchases", landing.PURCHASES_PREFIX, landing.PURCHASE_FIELDS),
        ):
            parsed = landing.parse_drops(lines, prefix, fields)
            store.append(f"raw_{kind}", landing.valid_rows(parsed, fields), label)
            store.append(f"quarantine_{kind}", landing.quarantined(parsed), label)
        store.append("processed_files", lines.select("file_name").distinct(), label)

    return handle


def stream_landing_ingest(spark, source_dir, schema, work: TableStore, checkpoint_dir, files_per_batch=None) -> DataFrame:
    run_stream(spark, source_dir, schema, checkpoint_dir, landing_handler(work), files_per_batch)
    return work.read("raw_radius_log")
