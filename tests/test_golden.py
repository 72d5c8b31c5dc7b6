"""A small hand-worked case: three areas, eleven events, seven purchases, in both modes.

The rows are made up for the test; expected values were worked out by hand from the rules.
"""

import datetime as dt

import pytest

from radiuslens.operators.grid import HourGrid
from radiuslens.plans.defaults import RadiusHistory, default_radius, default_radius_as_written
from radiuslens.plans.mart import hourly_impact, hourly_impact_as_written
from radiuslens.plans.reductions import reduction_events, reduction_events_as_written


def t(month, day, hour=0, minute=0):
    return dt.datetime(2024, month, day, hour, minute)


LOG = [
    ("A", 4000, t(1, 1)), ("A", 4000, t(1, 1, 12)), ("A", 2000, t(1, 2, 10, 10)), ("A", 4000, t(1, 2, 12, 40)),
    ("A", 3000, t(1, 4)), ("A", 5000, t(1, 5)), ("A", 4000, t(1, 7)),
    ("B", 3000, t(1, 1)), ("B", 2000, t(1, 3)), ("B", 2000, t(1, 3, 5)),
    ("C", 1000, t(1, 31, 8)),
]
PURCHASES = [
    ("p1", "A", t(1, 2, 10, 20), 10.0), ("p2", "A", t(1, 2, 10, 50), 20.0), ("p3", "A", t(1, 2, 11), 5.0),
    ("p4", "A", t(1, 9, 10, 15), 50.0), ("p5", "A", t(1, 9, 10, 45), None), ("p6", "B", t(1, 3, 2, 30), 7.0),
    ("p7", "Z", t(1, 2, 10, 30), 99.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    log = spark.createDataFrame(
        LOG, "delivery_area_id string, delivery_radius_meters bigint, event_started_timestamp timestamp_ntz"
    )
    purchases = spark.createDataFrame(
        [(i, r, r + dt.timedelta(minutes=20), a, 1000, area, r) for i, area, r, a in PURCHASES],
        "purchase_id string, time_received timestamp_ntz, time_delivered timestamp_ntz, end_amount_with_vat_eur double, "
        "dropoff_distance_straight_line_metres int, delivery_area_id string, ingested_at timestamp_ntz",
    )
    hours = spark.createDataFrame([(t(1, 1) + dt.timedelta(hours=h), t(1, 1) + dt.timedelta(hours=h + 1))
                                   for h in range(9 * 24)], "period_start timestamp_ntz, period_end timestamp_ntz")
    return RadiusHistory(log), purchases, HourGrid(hours)


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_default_radius_corrected(inputs):
    history, _, _ = inputs
    got = rows(default_radius(history), ["delivery_area_id", "default_delivery_radius", "event_started", "event_ended"])
    assert got == sorted([
        ("A", 4000, t(1, 1), t(1, 2, 10, 10)), ("A", 4000, t(1, 2, 10, 10), t(1, 2, 12, 40)),
        ("A", 4000, t(1, 2, 12, 40), t(1, 4)), ("A", 4000, t(1, 4), t(1, 5)), ("A", 5000, t(1, 5), t(1, 7)),
        ("A", 5000, t(1, 7), t(2, 7)), ("B", 3000, t(1, 1), t(1, 3)), ("B", 3000, t(1, 3), t(2, 3, 5)),
        ("C", None, t(1, 31, 8), t(2, 29, 8)),
    ], key=repr)


def test_default_radius_as_written(inputs):
    history, _, _ = inputs
    got = rows(default_radius_as_written(history),
               ["delivery_area_id", "default_delivery_radius", "event_started", "event_ended"])
    assert ("A", 5000, t(1, 7), None) in got and ("A", 5000, None, t(2, 7)) in got
    assert ("B", 3000, None, t(2, 3)) in got and ("C", None, None, t(2, 29, 8)) in got
    assert len(got) == 12


def test_reduction_events_both_modes(inputs):
    history, _, _ = inputs
    cols = ["delivery_area_id", "event_started_timestamp", "default_delivery_radius", "is_radius_reduction",
            "event_duration", "is_frontfill"]
    corrected = {(r[0], r[1], r[5]): r[2:5] for r in rows(reduction_events(history), cols)}
    assert corrected[("A", t(1, 2, 10, 10), False)] == (4000, 1, 2.5)
    assert corrected[("A", t(1, 7), False)] == (5000, 1, None)
    assert corrected[("B", t(1, 3, 5), False)] == (3000, 1, None)
    assert corrected[("C", t(1, 31, 8), False)] == (None, None, None)
    assert corrected[("A", t(1, 7), True)] == (5000, 0, 0.0)
    written = {(r[0], r[1], r[5]): r[2:5] for r in rows(reduction_events_as_written(history), cols)}
    assert written[("A", t(1, 1, 12), False)] == (4000, 0, 55)
    assert written[("A", t(1, 7), False)] == (None, None, None)
    assert written[("B", t(1, 3), False)] == (None, None, 12)
    assert written[("A", t(1, 7), True)] == (5000, 0, 0)
    assert written[("B", t(1, 3), True)] == (3000, 0, 0)
    assert written[("C", None, True)] == (None, 0, 0)


MEASURES = ["revenue", "purchase_count", "reduction_duration", "reduction_count"]
WOW = [f"{m}_wow_variation" for m in MEASURES]


def test_hourly_impact_corrected(inputs):
    history, purchases, grid = inputs
    mart = hourly_impact(grid, reduction_events(history), purchases)
    got = {(r["delivery_area_id"], r["period_start"]): r for r in mart.collect()}
    assert tuple(got[("A", t(1, 2, 10))][m] for m in MEASURES) == (30.0, 2, pytest.approx(50 / 60), 1)
    assert tuple(got[("A", t(1, 2, 11))][m] for m in MEASURES) == (5.0, 1, 1.0, 1)
    assert tuple(got[("A", t(1, 2, 12))][m] for m in MEASURES) == (0.0, 0, pytest.approx(40 / 60), 1)
    assert tuple(got[("A", t(1, 9, 10))][m] for m in MEASURES) == (50.0, 2, 0.0, 0)
    assert tuple(got[("A", t(1, 9, 10))][m] for m in WOW) == (20.0, 0, pytest.approx(-50 / 60), -1)
    assert tuple(got[("B", t(1, 3, 2))][m] for m in MEASURES) == (7.0, 1, 1.0, 1)
    assert all(k[0] != "Z" for k in got)
    assert mart.groupBy("delivery_area_per_hour_id").count().where("count > 1").count() == 0


def test_hourly_impact_as_written(inputs):
    history, purchases, grid = inputs
    mart = hourly_impact_as_written(grid, reduction_events_as_written(history), purchases.drop("ingested_at"))
    got = {}
    for r in mart.collect():
        got.setdefault((r["delivery_area_id"], r["period_start"]), []).append(r)
    a10 = got[("A", t(1, 2, 10))]
    assert [tuple(r[m] for m in MEASURES) for r in a10] == [(35.0, 3, 18, 3)]
    assert tuple(got[("A", t(1, 2, 11))][0][m] for m in MEASURES) == (5.0, 1, 6, 1)
    assert tuple(got[("A", t(1, 2, 12))][0][m] for m in MEASURES) == (0.0, 0, 6, 1)
    a9 = got[("A", t(1, 9, 10))][0]
    assert tuple(a9[m] for m in MEASURES) == (50.0, 2, 0, 0)
    assert tuple(a9[m] for m in WOW) == (15.0, -1, -18, -3)
    b2 = sorted(((tuple(r[m] for m in MEASURES), r["default_delivery_radius"]) for r in got[("B", t(1, 3, 2))]), key=repr)
    assert b2 == sorted([((7.0, 1, 0, None), None), ((7.0, 1, 0, 0), 3000)], key=repr)
