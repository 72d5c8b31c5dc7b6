"""Intervals and their hours are dealt over as many tasks as the hours call for, and none is lost."""

import datetime as dt

from radiuslens.operators import grid
from radiuslens.plans.mart import hourly_impact_exact, mart_tasks

START = dt.datetime(2025, 3, 1)


def test_long_intervals_are_spread(spark, monkeypatch):
    monkeypatch.setattr(grid, "HOURS_PER_TASK", 1000)
    hours = spark.createDataFrame([(START + dt.timedelta(hours=h),) for h in range(500)], "period_start timestamp_ntz")
    rows = [(str(i), START - dt.timedelta(days=9), START + dt.timedelta(days=90)) for i in range(10)] + [("open", START, None)]
    intervals = spark.createDataFrame(rows, "area string, start timestamp_ntz, end timestamp_ntz").coalesce(1)
    spread = grid.spread_intervals(intervals, grid.HourGrid(hours), "start", "end")
    assert spread.rdd.getNumPartitions() == 5
    assert sorted(map(str, spread.collect())) == sorted(map(str, intervals.collect()))


def test_the_mart_groups_few_hours_per_task(spark, monkeypatch):
    monkeypatch.setattr(grid, "GROUPED_HOURS_PER_TASK", 100)
    hours = grid.HourGrid(spark.createDataFrame([(START + dt.timedelta(hours=h),) for h in range(500)], "period_start timestamp_ntz"))
    events = [(str(i), 900, START, START + dt.timedelta(days=90), i % 2, False) for i in range(10)]
    reductions = spark.createDataFrame(events, """delivery_area_id string, default_delivery_radius bigint, event_started_timestamp timestamp_ntz,
        event_ended_timestamp timestamp_ntz, is_radius_reduction int, is_frontfill boolean""")
    bought = [(str(i), START + dt.timedelta(hours=i), 1.5, str(i % 10)) for i in range(500)]
    purchases = spark.createDataFrame(bought, "purchase_id string, time_received timestamp_ntz, end_amount_with_vat_eur double, delivery_area_id string")
    mart = hourly_impact_exact(hours, reductions, purchases, mart_tasks(hours, reductions))
    assert mart.rdd.getNumPartitions() == 50
    assert mart.selectExpr("count(*)", "sum(purchase_count)", "sum(reduction_minutes)").first()[:] == (5000, 500, 5 * 500 * 60)
