"""Data tests and reconciliations: NULL keys, id format, duplicate keys, and revenue and reduction
minutes that the mart leaves out.

Every check is an aggregate that Spark computes in one distributed pass per input; only the
small per-check result rows come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.functions import hour_index
from radiuslens.operators.grid import HOUR
from radiuslens.plans.cleaning import AREA, TS
from radiuslens.plans.defaults import RadiusHistory, default_radius
from radiuslens.plans.mart import (
    MartInputs,
    format_mart,
    hourly_coverage,
    hourly_impact_as_written,
    hourly_reductions,
)
from radiuslens.plans.reductions import reduction_events
from radiuslens.sources.tables import RawTables

ID_PATTERN = r"^[0-9a-f]{24}\z"


def null_key_failures(models: dict[str, DataFrame], column: str = AREA) -> DataFrame:
    """One row per model: how many rows have a NULL ``column``; ``passed`` when none."""
    rows = None
    for name, df in models.items():
        r = df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
            F.lit(name).alias("model"), F.lit(column).alias("column_name"), F.col("failures").cast("long")
        )
        rows = r if rows is None else rows.unionByName(r)
    return rows.withColumn("passed", F.col("failures") == 0)


def data_quality_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table column: rows, NULLs, repeated rows and keys whose rows disagree.

    ``tables`` maps a name to (DataFrame, key columns). Keys with a NULL part are not counted.
    """
    out = None
    for name, (df, key) in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        )
        distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        n_distinct = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"))
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        conflicts = distinct_rows.where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("_v")).agg(
            F.count_if(F.col("_v") > 1).alias("conflicting_keys")
        )
        # The three one-row aggregates are combined by a union and a constant-key group-by.
        pieces = [counts, n_distinct, conflicts]
        names = [c for piece in pieces for c in piece.columns]
        union = None
        for piece in pieces:
            padded = piece.select(
                *[F.col(c) if c in piece.columns else F.lit(None).cast("long").alias(c) for c in names]
            )
            union = padded if union is None else union.unionByName(padded)
        summary = union.agg(*[F.max(c).alias(c) for c in names])
        per_col = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count")) for i, c in enumerate(cols)])
        )
        rows = summary.select(
            F.lit(name).alias("table_name"), per_col.alias("c"), "row_count", "distinct_rows", "conflicting_keys"
        ).select(
            "table_name",
            F.col("c.column_name").alias("column_name"),
            F.col("row_count").cast("long"),
            F.col("c.null_count").cast("long").alias("null_count"),
            (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
            F.col("conflicting_keys").cast("long"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def id_format_check(columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (table, column): non-NULL values, values over 24 characters, values not 24 hex digits."""
    out = None
    for table, column, df in columns:
        c = F.col(column)
        r = df.agg(
            F.count(c).alias("checked"),
            F.count_if(F.length(c) > 24).alias("too_long"),
            F.count_if(c.isNotNull() & ~c.rlike(ID_PATTERN)).alias("bad_format"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.col("checked").cast("long"), F.col("too_long").cast("long"), F.col("bad_format").cast("long"))
        out = r if out is None else out.unionByName(r)
    return out


def key_uniqueness(marts: dict[str, DataFrame], key: str = "delivery_area_per_hour_id") -> DataFrame:
    out = None
    for mode, df in marts.items():
        per_id = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        r = per_id.agg(
            F.sum("_n").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count_if(F.col("_n") > 1).alias("duplicated_ids"),
        ).select(F.lit(mode).alias("mode"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                 F.col("distinct_ids").cast("long"), F.col("duplicated_ids").cast("long"))
        out = r if out is None else out.unionByName(r)
    return out.withColumn("passed", F.col("duplicated_ids") == 0)


def uncovered_purchases(m: MartInputs) -> DataFrame:
    """Purchases the mart leaves out, with the first reason that applies."""
    p = m.purchases.withColumn(HOUR, hour_index("time_received"))
    areas = m.history.clean_log.select(AREA).distinct().withColumn("_known", F.lit(True))
    hours = m.grid.indexed().select(HOUR, F.lit(True).alias("_in_grid"))
    cov = hourly_coverage(m.grid, m.reductions()).where(F.col(AREA).isNotNull())
    cov = cov.select(HOUR, AREA, F.lit(True).alias("_cov")).distinct()
    j = p.join(areas, AREA, "left").join(hours, HOUR, "left").join(cov, [HOUR, AREA], "left")
    reason = (
        F.when(F.col(AREA).isNull(), "null_area")
        .when(F.col("_known").isNull(), "unknown_area")
        .when(F.col("_in_grid").isNull(), "outside_calendar")
        .when(F.col("_cov").isNull(), "not_covered")
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "purchase_id", AREA, "time_received", "end_amount_with_vat_eur", "reason"
    )


def _money(c: str):
    return F.coalesce(F.col(c).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def revenue_reconciliation(m: MartInputs) -> DataFrame:
    day = F.to_date("time_received").alias("day")
    total = m.purchases.where(F.col("time_received").isNotNull()).groupBy(day).agg(
        F.sum(_money("end_amount_with_vat_eur")).alias("total")
    )
    mart = m.impact_exact().groupBy(F.to_date("period_start").alias("day")).agg(F.sum("revenue_exact").alias("mart"))
    lost = uncovered_purchases(m).where(F.col("time_received").isNotNull()).groupBy(day).agg(
        F.sum(_money("end_amount_with_vat_eur")).alias("lost")
    )
    j = total.join(mart, "day", "left").join(lost, "day", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    mart_v, lost_v = F.coalesce("mart", zero), F.coalesce("lost", zero)
    return j.select(
        "day",
        F.col("total").cast("double").alias("total_revenue"),
        mart_v.cast("double").alias("mart_revenue"),
        lost_v.cast("double").alias("uncovered_revenue"),
        (F.col("total") == mart_v + lost_v).alias("balanced"),
    )


def reduction_minutes_reconciliation(m: MartInputs) -> DataFrame:
    red = m.reductions()
    areas = red.where(F.col("is_radius_reduction") == 1).select(AREA).distinct()
    ev = hourly_reductions(m.grid, red).groupBy(AREA).agg(F.sum("reduction_minutes").alias("ev"))
    mart = m.impact_exact().where(F.col(AREA).isNotNull()).groupBy(AREA).agg(F.sum("reduction_minutes").alias("mm"))
    j = areas.join(ev, AREA, "left").join(mart, AREA, "left")
    ev_v = F.coalesce("ev", F.lit(0)).cast("long")
    mm_v = F.coalesce("mm", F.lit(0)).cast("double")
    return j.select(AREA, ev_v.alias("event_minutes"), mm_v.alias("mart_minutes"), (ev_v - mm_v).alias("lost_minutes"))


# ---------------------------------------------------------------- jobs


def not_null_checks_job(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    history = RadiusHistory.from_raw(raw.radius_log)
    return null_key_failures({
        "stage_radius_log": raw.radius_log,
        "default_radius": default_radius(history),
        "reduction_events": reduction_events(history),
    })


def data_quality_report_job(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    return data_quality_report({
        "delivery_radius_log": (raw.radius_log, [AREA, TS]),
        "purchases": (raw.purchases, ["purchase_id"]),
        "purchase_updates": (raw.purchase_updates, ["purchase_id"]),
    })


def id_format_check_job(spark, tables_dir):
    raw = RawTables(spark, tables_dir)
    return id_format_check([
        ("delivery_radius_log", AREA, raw.radius_log),
        ("purchases", "purchase_id", raw.purchases),
        ("purchases", AREA, raw.purchases),
        ("purchase_updates", "purchase_id", raw.purchase_updates),
        ("purchase_updates", AREA, raw.purchase_updates),
    ])


def mart_key_uniqueness_job(spark, tables_dir):
    m = MartInputs(spark, tables_dir)
    staged = m.raw.purchases.drop("ingested_at")
    return key_uniqueness({
        "corrected": format_mart(m.impact_exact()),
        "as_written": hourly_impact_as_written(m.grid, m.reductions_as_written(), staged),
    })


def uncovered_purchases_job(spark, tables_dir):
    return uncovered_purchases(MartInputs(spark, tables_dir))


def revenue_reconciliation_job(spark, tables_dir):
    return revenue_reconciliation(MartInputs(spark, tables_dir))


def reduction_minutes_reconciliation_job(spark, tables_dir):
    return reduction_minutes_reconciliation(MartInputs(spark, tables_dir))

