"""Reports and checks on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from radiuslens.operators.sequence import latest_per_key
from radiuslens.plans.checks import data_quality_report, key_uniqueness
from radiuslens.plans.defaults import RadiusHistory
from radiuslens.plans.reports import approx_hourly_revenue_quantiles, approx_run_duration_quantiles

LOG = "delivery_area_id string, delivery_radius_meters bigint, event_started_timestamp timestamp_ntz"
PURCHASE = (
    "purchase_id string, time_received timestamp_ntz, time_delivered timestamp_ntz, end_amount_with_vat_eur double, "
    "dropoff_distance_straight_line_metres int, delivery_area_id string"
)


def t(hour, minute=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, minutes=minute)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_run_duration_quantiles(spark):
    # Runs of 1 to 100 minutes, in turn at two radii; the last run stays open.
    starts = [t(0, n * (n + 1) // 2) for n in range(101)]
    log = spark.createDataFrame([("A", 1000 + i % 2, s) for i, s in enumerate(starts)], LOG)
    ((area, runs, p50, p90, p99),) = rows(approx_run_duration_quantiles(RadiusHistory(log)))
    assert (area, runs) == ("A", 100)
    assert (p50, p90, p99) == pytest.approx((50, 90, 99), abs=1)


def test_hourly_revenue_quantiles(spark):
    mart = spark.createDataFrame(
        [("A", t(0), i) for i in range(1, 101)] + [("A", t(24), 7), (None, t(24), 900)],
        "delivery_area_id string, period_start timestamp_ntz, revenue_exact long",
    )
    first, second = rows(approx_hourly_revenue_quantiles(mart))
    assert first[1] == 100 and first[2:] == pytest.approx((50, 95), abs=1)
    assert second == (dt.date(2024, 1, 2), 1, 7, 7)


def test_quality_counts_nulls_repeats_and_conflicts(spark):
    table = spark.createDataFrame([("k", 1), ("k", 1), ("k", 2), ("m", None), (None, 3), (None, 4)], "id string, v int")
    assert rows(data_quality_report({"x": (table, ["id"])})) == [("x", "id", 6, 2, 1, 1), ("x", "v", 6, 1, 1, 1)]


def test_repeated_mart_keys_are_reported(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "delivery_area_per_hour_id string")
    found = rows(key_uniqueness({"good": ids("a", "b"), "bad": ids("a", "a", "b")}))
    assert found == [("bad", 3, 2, 1, False), ("good", 2, 2, 0, True)]


def test_latest_row_keeps_all_columns_whether_ordered_by_name_or_expression(spark):
    table = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 4, "y"), ("a", 2, 3, "z"), ("b", None, 1, "w")], "k string, v int, n int, s string")
    latest = latest_per_key(table, ["k"], ["v", -table["n"]])
    assert latest.columns == table.columns
    assert rows(latest) == [("a", 2, 3, "z"), ("b", None, 1, "w")]
