"""Drop files are taken once, however often they are offered or replayed."""

from radiuslens.session import new_work_dir
from radiuslens.sources.store import TableStore
from radiuslens.streaming.jobs import landing_handler

FIRST = ("drop/d/delivery_radius_log_1.csv", 1, "a,5,2025-03-01 00:00:00")
SECOND = ("drop/d/delivery_radius_log_2.csv", 1, "b,6,2025-03-01 00:00:00")


def test_files_are_taken_once(spark):
    store = TableStore(spark, new_work_dir(spark, "landing-stream-test"))
    handle = landing_handler(store)
    batch = lambda *rows: spark.createDataFrame(rows, "file_name string, line_no long, line string")
    areas = lambda: sorted(r["delivery_area_id"] for r in store.read("raw_radius_log").collect())
    handle(batch(FIRST, FIRST), 0)
    assert areas() == ["a"]
    # Stopped after the rows were written and before the file was recorded: the batch comes again.
    handle(batch(FIRST, FIRST), 0)
    assert areas() == ["a"]
    handle(batch(FIRST, SECOND), 1)
    handle(batch(FIRST, SECOND), 1)
    assert areas() == ["a", "b"]
