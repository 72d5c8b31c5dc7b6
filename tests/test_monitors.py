"""Radius monitors on hand-worked events: the same rows for any batch size, quiet areas included."""

import datetime as dt

import pytest

from radiuslens.session import new_work_dir
from radiuslens.sources.store import TableStore
from radiuslens.sources.tables import RADIUS_LOG, SCHEMAS
from radiuslens.streaming import monitors


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


# Made-up events: area, radius, time; each arrives an hour later.
EVENTS = [
    ("a", 3000, at(1)),
    ("b", 500, at(3)),
    ("a", 2000, at(3, 1)),  # below the 3000 held for two days
    ("a", 1500, at(3, 5)),  # stays below
    ("a", 3000, at(3, 7)),
    ("a", 1000, at(3, 9)),  # below again, and held for over a day
    ("a", 900, at(5)),  # below 1000, which has become the default
    (None, 900, at(5)),
]


def feed(spark, batch_size, handler):
    rows = [(*event, event[2] + dt.timedelta(hours=1)) for event in EVENTS]
    for i in range(0, len(rows), batch_size):
        handler(spark.createDataFrame(rows[i:i + batch_size], SCHEMAS[RADIUS_LOG]), i)


@pytest.mark.parametrize("batch_size", [3, 8])
def test_alerts_on_each_drop_below_the_default_in_force(spark, batch_size):
    store = TableStore(spark, new_work_dir(spark, "alerts"))
    feed(spark, batch_size, monitors.monitor_handler(store, monitors.ALERTS, monitors.drops_below_default))
    alerts = [tuple(r)[:5] for r in store.read(monitors.ALERTS).orderBy("event_started_timestamp").collect()]
    assert alerts == [
        ("a", at(3, 1), 2000, 3000, 3000),
        ("a", at(3, 9), 1000, 3000, 3000),
        ("a", at(5), 900, 1000, 1000),
    ]


@pytest.mark.parametrize("batch_size", [4, 8])
def test_runs_are_flagged_as_they_near_a_day_without_new_events(spark, batch_size):
    store = TableStore(spark, new_work_dir(spark, "watch"))
    feed(spark, batch_size, monitors.monitor_handler(store, monitors.WATCHED, monitors.runs_nearing_default))
    flagged = {(r[0], r[1], r["flagged_at"], r["run_end"]) for r in monitors.flagged_runs(store).collect()}
    assert flagged == {
        ("a", 3000, at(1, 20), at(3, 1)),
        ("b", 500, at(3, 20), None),
        ("a", 1000, at(4, 5), at(5)),
    }
