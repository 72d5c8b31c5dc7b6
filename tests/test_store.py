"""Table store: upserts by key rewrite only touched partitions, follow schema changes, and never
disturb a snapshot a reader already holds."""

import os
import tempfile

from radiuslens.sources.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_partitions_schema_and_snapshots(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    first = spark.createDataFrame([("a", "2025-03-01", 1), ("b", "2025-03-02", 2)], "id string, day string, v int")
    assert store.upsert("t", first, ["id"], "day") == ["2025-03-01", "2025-03-02"]
    snapshot = store.read("t")

    moved = spark.createDataFrame([("a", "2025-03-03", 5), ("c", "2025-03-02", 7)], "id string, day string, v int")
    assert store.upsert("t", moved, ["id"], "day") == ["2025-03-01", "2025-03-02", "2025-03-03"]
    assert rows(store.read("t")) == [("a", "2025-03-03", 5), ("b", "2025-03-02", 2), ("c", "2025-03-02", 7)]
    assert store.partitions("t") == ["2025-03-02", "2025-03-03"]
    assert rows(snapshot) == [("a", "2025-03-01", 1), ("b", "2025-03-02", 2)]

    assert store.upsert("t", moved, ["id"], "day") == ["2025-03-02", "2025-03-03"]
    assert rows(store.read("t")) == [("a", "2025-03-03", 5), ("b", "2025-03-02", 2), ("c", "2025-03-02", 7)]

    wider = spark.createDataFrame([("c", "2025-03-02", 8.0, "x")], "id string, day string, v double, extra string")
    store.upsert("t", wider, ["id"], "day")
    assert rows(store.read("t")) == [
        ("a", "2025-03-03", 5.0, None), ("b", "2025-03-02", 2.0, None), ("c", "2025-03-02", 8.0, "x"),
    ]
    manifests = [n for n in os.listdir(os.path.join(store.root, "t")) if n.startswith("_manifest.")]
    assert len(manifests) == 4
