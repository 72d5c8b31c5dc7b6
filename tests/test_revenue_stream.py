"""Hours are published once when their lateness bound has passed; later moves are corrections."""

import datetime as dt
from collections import Counter

import pytest

from radiuslens.session import new_work_dir
from radiuslens.sources.store import TableStore
from radiuslens.sources.tables import PURCHASES, SCHEMAS
from radiuslens.streaming.jobs import hourly_revenue_handler

DAY = dt.datetime(2025, 3, 1)


def purchase(key, received, amount, arrived, area="a"):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    return (key, at(received), None, amount, 1, area, at(arrived))


# Made-up purchases in the order of their arrival (hours after DAY).
ARRIVALS = [
    purchase("p1", 10.5, 5.0, 11), purchase("p2", 10.2, 7.25, 11), purchase("p3", 12, None, 13, "b"),
    purchase("p4", 20, 1.0, 30), purchase("p2", 10.2, 8.0, 58.9),
    purchase("late", 10.1, 99.0, 59), purchase("p5", 70, 2.0, 71),
    purchase("p1", 72.5, 6.0, 75), purchase("p3", 73, 3.0, 76, "b"), purchase("p6", 140, 4.0, 141),
]
HOURS = {(10, "a"): (8.0, 1), (20, "a"): (1.0, 1), (70, "a"): (2.0, 1), (72, "a"): (6.0, 1), (73, "b"): (3.0, 1), (140, "a"): (4.0, 1)}


def by_hour(rows, revenue, count):
    out = Counter(), Counter()
    for r in rows:
        key = int((r["period_start"] - DAY).total_seconds() // 3600), r["delivery_area_id"]
        out[0][key] += r[revenue]
        out[1][key] += r[count]
    return {k: (out[0][k], out[1][k]) for k in out[1] if out[1][k]}


# In small batches the purchase of area b moves before its first hour is final.
@pytest.mark.parametrize("size, corrected", [(3, {("a", -5.0, -1)}), (7, {("a", -5.0, -1), ("b", 0.0, -1)})])
def test_final_hours_and_corrections_add_up(spark, size, corrected, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "revenue-stream"))
    handle = hourly_revenue_handler(store)
    batches = [spark.createDataFrame(ARRIVALS[i : i + size], SCHEMAS[PURCHASES]) for i in range(0, len(ARRIVALS), size)]
    for i, batch in enumerate(batches):
        # The batch stops before its hours are written, and is repeated.
        with monkeypatch.context() as stopped:
            stopped.setattr(store, "replace_partitions" if i else "replace", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                handle(batch, i)
        handle(batch, i)
        handle(batch, i)
    assert by_hour(store.read("hourly_revenue").collect(), "revenue", "purchase_count") == HOURS
    final = store.read("final_hourly_revenue").collect()
    assert len({(r["period_start"], r["delivery_area_id"]) for r in final}) == len(final)
    corrections = store.read("revenue_corrections").collect()
    assert {(r["delivery_area_id"], r["revenue_change"], r["purchase_count_change"]) for r in corrections} == corrected
    rows = [{**r.asDict(), "n": r["purchase_count"]} for r in final]
    rows += [{**r.asDict(), "revenue": r["revenue_change"], "n": r["purchase_count_change"]} for r in corrections]
    # Hour 140 is still open.
    assert by_hour(rows, "revenue", "n") == {k: v for k, v in HOURS.items() if k[0] < 92}
