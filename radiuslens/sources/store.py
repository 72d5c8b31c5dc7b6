"""Tables on shared storage that are replaced or upserted without readers ever seeing a partial write.

Each table is a folder holding immutable data folders and numbered JSON manifests; the highest
manifest names the data folders that make up the current table, one or more per partition value. A write
stages new data folders first and then publishes the next manifest with one file rename, so a
reader sees either the old or the new table, a write interrupted part-way leaves the old table in
place, and nothing a reader might still use is ever deleted. An upsert rewrites only the
partitions that hold changed keys; untouched partitions keep their files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_PREFIX = "_manifest."
_PART = "_part"


class _Fs:
    """The Hadoop file system of a path, as seen by the Spark driver."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io
        self._unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            return self._io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_files(self, path: str) -> list[str]:
        return [st.getPath().getName() for st in self.fs.listStatus(self._Path(path)) if st.isFile()]

    def list_dirs(self, path: str) -> list[str]:
        return [st.getPath().getName() for st in self.fs.listStatus(self._Path(path)) if st.isDirectory()]

    def unescape(self, value: str) -> str:
        return self._unescape(value)

    def write_text_new(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` only if it does not exist yet: the text goes to a temporary
        file that is renamed into place. Returns False when another writer took ``path`` first."""
        tmp = self._Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        target = self._Path(path)
        if not self.fs.exists(target) and self.fs.rename(tmp, target):
            return True
        self.fs.delete(tmp, False)
        return False


class Snapshot:
    """A table as one manifest describes it; later writes don't change what it reads."""

    def __init__(self, store: "TableStore", name: str, manifest: dict):
        self._store, self._name = store, name
        self.parts = manifest["parts"]
        self.schema = StructType.fromJson(json.loads(manifest["schema"]))

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """The table, or only the listed partitions."""
        return self._store._read_folders(self._name, self.schema, self.folders(partitions))

    def folders(self, partitions: list[str] | None = None) -> list[str]:
        """The data folders of the table, or only of the listed partitions."""
        keys = sorted(self.parts) if partitions is None else [p for p in sorted(set(partitions)) if p in self.parts]
        held = [self.parts[k] for k in keys]
        return [folder for part in held for folder in ([part] if isinstance(part, str) else part)]

    def read_beside(self, other: "Snapshot") -> DataFrame:
        """The rows in data folders that ``other``, a snapshot of the same table, doesn't read. Folders never
        change, so all rows that differ between the two are among them."""
        shared = set(other.folders())
        return self._store._read_folders(self._name, self.schema, [f for f in self.folders() if f not in shared])

    def since(self, first: dt.date) -> DataFrame:
        """A table partitioned by day from ``first`` on; rows without a day are left out."""
        return self.read([p for p in self.parts if p != "null" and p >= first.isoformat()])


class TableStore:
    """Named tables below ``root`` (a folder on the cluster's shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)
        self._numbers: dict[str, int] = {}

    # -------------------------------------------------------------- manifest

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _latest(self, name: str) -> int:
        """The number of the newest manifest, 0 before the first. Manifests are never removed, so the
        folder is listed once and later only asked for the next number."""
        folder = self._dir(name)
        if name not in self._numbers:
            files = self._fs.list_files(folder) if self._fs.exists(folder) else []
            self._numbers[name] = max(
                (int(n[len(MANIFEST_PREFIX):-len(".json")]) for n in files if n.startswith(MANIFEST_PREFIX) and n.endswith(".json")),
                default=0,
            )
        number = self._numbers[name]
        while self._fs.exists(self._manifest_path(name, number + 1)):
            number += 1
        self._numbers[name] = number
        return number

    def _manifest_path(self, name: str, version: int) -> str:
        return f"{self._dir(name)}/{MANIFEST_PREFIX}{version:010d}.json"

    def _manifest(self, name: str) -> dict | None:
        number = self._latest(name)
        return json.loads(self._fs.read_text(self._manifest_path(name, number))) if number else None

    def _publish(self, name: str, schema: StructType, partition_col: str | None, parts: dict[str, str | list[str]]) -> None:
        """Publish a new manifest as the next numbered file; earlier manifests stay as history."""
        manifest = json.dumps({"schema": schema.json(), "partition_col": partition_col, "parts": parts}, sort_keys=True)
        if not self._fs.write_text_new(self._manifest_path(name, self._latest(name) + 1), manifest):
            raise RuntimeError(f"table {name} was changed by another writer")

    def exists(self, name: str) -> bool:
        return self._manifest(name) is not None

    def partitions(self, name: str) -> list[str]:
        m = self._manifest(name)
        return sorted(m["parts"]) if m else []

    def schema(self, name: str) -> StructType | None:
        m = self._manifest(name)
        return StructType.fromJson(json.loads(m["schema"])) if m else None

    def read(self, name: str, partitions: list[str] | None = None) -> DataFrame | None:
        """The current table (or only the listed partitions); None when it was never written."""
        current = self.snapshot(name)
        return current.read(partitions) if current else None

    def snapshot(self, name: str) -> Snapshot | None:
        """The current table, to be read as it is now whatever is written later; None when it was never written."""
        m = self._manifest(name)
        return Snapshot(self, name, m) if m else None

    def _read_folders(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        # A folder that another table wrote is given from the root of the store on, with a leading slash.
        paths = [f"{self.root}{f}" if f.startswith("/") else f"{self._dir(name)}/{f}" for f in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    # -------------------------------------------------------------- writes

    def stage(self, name: str, df: DataFrame, partition_col: str | None) -> dict[str, str]:
        """Write ``df`` into a new data folder; return partition value -> folder (relative).

        The written partitions are found by listing the new folder, so no extra pass over the data
        is needed to learn them. Rows are rebalanced on the partition value first, so a partition
        gets a few files of even size instead of one from every task.
        """
        version = f"v-{uuid.uuid4().hex}"
        folder = f"{self._dir(name)}/{version}"
        if partition_col is None:
            df.write.mode("errorifexists").parquet(folder)
            return {"all": version}
        keyed = df.withColumn(_PART, F.col(partition_col).cast("string")).hint("rebalance", _PART)
        keyed.write.mode("errorifexists").partitionBy(_PART).parquet(folder)
        parts = {}
        for child in self._fs.list_dirs(folder):
            if child.startswith(f"{_PART}="):
                value = child[len(_PART) + 1:]
                value = "null" if value == "__HIVE_DEFAULT_PARTITION__" else self._fs.unescape(value)
                parts[value] = f"{version}/{child}"
        return parts

    def staged(self, name: str, df: DataFrame, partition_col: str) -> tuple[StructType, str, dict[str, str]]:
        """:meth:`stage` with what else :meth:`swap` has to know."""
        return df.schema, partition_col, self.stage(name, df, partition_col)

    def read_staged(self, name: str, staged: tuple[StructType, str, dict[str, str]]) -> DataFrame:
        """Rows from :meth:`staged` that aren't published yet."""
        return self._read_folders(name, staged[0], sorted(staged[2].values()))

    def replace(self, name: str, df: DataFrame, partition_col: str | None = None,
                check: Callable[[DataFrame], None] | None = None) -> None:
        """Replace the whole table with ``df``. ``check`` gets the written rows before anyone else can
        see them; when it raises, the old table stays."""
        parts = self.stage(name, df, partition_col)
        if check:
            check(self._read_folders(name, df.schema, sorted(parts.values())))
        self._publish(name, df.schema, partition_col, parts)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Add the rows of ``df`` to an unpartitioned table (creating it on first use).

        Rows that were added before under the same ``label`` are replaced, so a write that is
        repeated after a stop counts once.
        """
        m = self._manifest(name)
        staged = self.stage(name, df, None)["all"]
        parts = dict(m["parts"]) if m else {}
        parts[label or staged] = staged
        self._publish(name, df.schema, None, parts)

    def replace_partitions(self, name: str, df: DataFrame, partitions: list[str]) -> None:
        """Replace the listed partitions with the rows of ``df`` (all of which must fall in them).

        Listed partitions without rows in ``df`` disappear; partitions not listed keep their files.
        """
        col = self._manifest(name)["partition_col"]
        self.swap(name, df.schema, col, self.stage(name, df, col), partitions)

    def swap(self, name: str, schema: StructType, partition_col: str, staged: dict[str, str], partitions: list[str]) -> None:
        """Publish ``staged`` partitions (from :meth:`stage`) in place of the listed ones."""
        m = self._manifest(name)
        parts = {k: v for k, v in m["parts"].items() if k not in set(partitions)} if m else {}
        self._publish(name, schema, partition_col, parts | staged)

    def publish_folders(self, name: str, schema: StructType, partition_col: str, parts: dict[str, list[str]]) -> Snapshot:
        """Make the table consist of these staged folders, listed by partition value."""
        now = self._manifest(name)
        if now is None or now["parts"] != parts:
            self._publish(name, schema, partition_col, parts)
        return self.snapshot(name)

    def upsert(self, name: str, delta: DataFrame, key: list[str], partition_col: str | None = None,
               partition_may_move: bool = True) -> list[str]:
        """Insert or replace ``delta`` rows by ``key`` (one delta row per key) and return the
        partitions rewritten. The first write creates the table. Columns follow ``delta``: new
        columns read NULL on old rows, removed columns are dropped, and such a schema change
        rewrites every partition. When ``partition_may_move``, a key whose partition value changed
        also leaves its old partition; tables whose key fixes the partition can skip that lookup."""
        m = self._manifest(name)
        if m is None:
            self.replace(name, delta, partition_col)
            return self.partitions(name)
        col = m["partition_col"]
        stored = StructType.fromJson(json.loads(m["schema"]))
        if col is None or stored != delta.schema:
            merged = sync_schema(self.read(name), delta.schema)
            merged = merged.join(delta.select(*key), key, "left_anti").unionByName(delta)
            self.replace(name, merged, col)
            return self.partitions(name)
        touched = delta.select(F.col(col).cast("string").alias("_p"))
        if partition_may_move:
            old_home = self.read(name).select(*key, col).join(delta.select(*key), key, "left_semi")
            touched = touched.union(old_home.select(F.col(col).cast("string").alias("_p")))
        affected = sorted({"null" if r[0] is None else r[0] for r in touched.distinct().collect()})
        if not affected:
            return []
        old = self.read(name, affected)
        merged = old.join(delta.select(*key), key, "left_anti").unionByName(delta)
        self.replace_partitions(name, merged, affected)
        return affected


def sync_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reshape ``df`` to ``schema``: fields it lacks become typed NULLs, fields not in ``schema``
    are dropped, and shared fields are cast to the incoming type, in the incoming order."""
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
