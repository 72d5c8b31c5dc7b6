"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has a codebook of its own, so K + K
centres span a grid of K x K cells, and every vector is indexed in its cell. A query visits the
cells nearest to it in the order of a lower bound: how far it would have to move, summed over both
halves, to reach the cell. It stops at the distance that a neighbour moved in a random direction
almost never exceeds. Vectors met there are compared exactly in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiuslens.llm.components import connected_components, smallest_reachable
from radiuslens.llm.tables import corpus_table
from radiuslens.session import materialize

SIMILARITY = 0.98
# Vectors of one label that a grid cell holds on average.
CELL_ROWS = 64
# Vectors per centre that the codebooks are fitted on.
SAMPLE_PER_CENTRE = 64
# Standard deviations of a random move along one direction that the search covers. At 3.2 it misses
# one neighbour in a thousand at most; the full distance would visit a large part of the grid.
DEVIATIONS = 3.2
# Vectors of a cell that are compared at a time.
BLOCK_ROWS = 1024


@dataclass
class MultiIndex:
    """The centres of both halves of the vectors of one length."""

    centres: tuple[np.ndarray, np.ndarray]

    def bounds(self, unit: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per half: the nearest centre, and the squared way from each vector to each centre's cell."""
        half = self.centres[0].shape[1]
        nearest, ways = [], []
        for part, centres in zip((unit[:, :half], unit[:, half:]), self.centres):
            apart = (part**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * part @ centres.T
            own = apart.argmin(axis=1)
            lengths = (centres**2).sum(1)
            between = np.sqrt(np.maximum(lengths[:, None] + lengths - 2 * centres @ centres.T, 1e-24))
            way = np.maximum(0, apart - apart.min(axis=1, keepdims=True)) / (2 * between[own])
            way[np.arange(len(own)), own] = 0
            nearest.append(own)
            ways.append(way**2)
        return nearest, ways

    def visits(self, ways: list[np.ndarray], limit: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of all cells within ``limit``, by walking both sorted lists of centres at once."""
        order = [w.argsort(axis=1, kind="stable") for w in ways]
        sorted_ways = [np.take_along_axis(w, o, axis=1) for w, o in zip(ways, order)]
        rows, cells = [], []
        k = len(self.centres[1])
        for i in range(len(self.centres[0])):
            live = np.flatnonzero(sorted_ways[0][:, i] <= limit)
            if not len(live):
                break
            for j in range(k):
                live = live[sorted_ways[0][live, i] + sorted_ways[1][live, j] <= limit]
                if not len(live):
                    break
                rows.append(live)
                cells.append(order[0][live, i] * k + order[1][live, j])
        return np.concatenate(rows), np.concatenate(cells)


def _centres(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from evenly spaced points of the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        own = ((points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def _unit(rows: pa.Array | pd.Series) -> np.ndarray:
    values = np.array(rows.to_pylist() if isinstance(rows, pa.Array) else rows.tolist(), np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_indexes(vectors: DataFrame) -> dict[int, MultiIndex]:
    """An index for each vector length, from a sample that grows with the square root of the rows."""
    out = {}
    largest = vectors.groupBy("label", F.size("embedding").alias("d")).count().groupBy("d").agg(F.max("count").alias("n"), F.sum("count").alias("all"))
    for r in largest.collect():
        k = math.ceil(math.sqrt(r["n"] / CELL_ROWS))
        share = min(1.0, k * SAMPLE_PER_CENTRE * 1.2 / r["all"])
        mixed = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
        sample = vectors.where((F.size("embedding") == r["d"]) & (mixed <= int(share * (1 << 30)))).orderBy(mixed, "node").select("embedding")
        rows = sample.toPandas()["embedding"]
        unit = _unit(rows) if len(rows) else np.ones((1, r["d"]))
        half = r["d"] // 2
        out[r["d"]] = MultiIndex((_centres(unit[:, :half], k), _centres(unit[:, half:], k)))
    return out


def _deal(vectors: DataFrame, limit: float, deviations: float | None) -> DataFrame:
    """Each vector once as a member of its cell, with the list of cells that it visits, and once for every
    such cell, with its own cell as the only one in the list."""
    shared = vectors.sparkSession.sparkContext.broadcast(fit_indexes(vectors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(e) for e in batch.column("embedding").to_pylist()], np.int64)
            for d in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == d)))
                index = shared.value[int(d)]
                nearest, ways = index.bounds(_unit(part.column("embedding")))
                rows, cells = index.visits(ways, limit * (1 if deviations is None else min(1, deviations**2 / d)))
                home = nearest[0] * len(index.centres[1]) + nearest[1]
                take = np.concatenate([np.arange(part.num_rows), rows])
                cell = np.concatenate([home, cells])
                visited = np.concatenate([cells[np.argsort(rows, kind="stable")], home[rows]])
                listed = np.concatenate([np.bincount(rows, minlength=part.num_rows), np.ones(len(rows), np.int64)])
                others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(listed)), pa.int32()), pa.array(visited, pa.int64()))
                out = part.take(pa.array(take))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cell, pa.int64()), pa.array(np.arange(len(take)) < part.num_rows), others],
                    names=[*out.schema.names, "cell", "member", "others"],
                )

    schema = ", ".join(f"{n} {t}" for n, t in vectors.dtypes)
    return vectors.mapInArrow(run, f"{schema}, cell long, member boolean, others array<long>")


def _visits_back(visitors: pd.DataFrame, members: pd.DataFrame) -> np.ndarray:
    """For each visitor and member whether the member visits the visitor's cell too."""
    homes, which = np.unique(np.array([o[0] for o in visitors["others"]]), return_inverse=True)
    cells = np.concatenate(members["others"].tolist())
    owner = np.repeat(np.arange(len(members)), [len(o) for o in members["others"]])
    at = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
    known = homes[at] == cells
    visits = np.zeros((len(homes), len(members)), bool)
    visits[at[known], owner[known]] = True
    return visits[which]


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY, deviations: float | None = DEVIATIONS) -> DataFrame:
    """How many others each vector links with, and its component.

    ``vectors`` has vec_id, embedding and label. Two vectors link when their labels are equal, their
    lengths are equal and their cosine is at least ``similarity``. A vector that is NULL, zero or
    empty, or holds NULL or non-finite components, or has no label, links with nothing. Equal
    vectors are indexed once, however many rows hold them. Rows with a NULL id have no component.

    ``deviations`` is how far the search goes, in standard deviations of a random move. None makes it
    exact: every cell that can hold a neighbour is visited. A link found from one end counts for both.
    """
    rows = vectors.select(
        "vec_id",
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("string").alias("label"),
    )
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)) & (largest > 0) & (largest < float("inf"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    distinct = materialize(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    # Unit vectors with this cosine are sqrt(2 - 2 cosine) apart.
    dealt = materialize(_deal(distinct, 2 - 2 * similarity, deviations))
    place = ["label", "length", "cell"]
    dealt = dealt.withColumn("length", F.size("embedding"))
    sizes = dealt.groupBy(*place).agg(
        F.greatest(F.ceil(F.count_if("member") / BLOCK_ROWS), F.lit(1)).cast("int").alias("m"),
        F.greatest(F.ceil(F.count_if(~F.col("member")) / BLOCK_ROWS), F.lit(1)).cast("int").alias("v"),
    )
    mine = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    spread = lambda n, f: F.transform(F.sequence(F.lit(0), F.col(n) - 1), f)
    blocks = F.when(F.col("member"), spread("v", lambda i: F.struct(mine("m").alias("x"), i.alias("y")))).otherwise(
        spread("m", lambda i: F.struct(i.alias("x"), mine("v").alias("y")))
    )
    met = dealt.join(sizes, place).select(*place, "node", "copies", "embedding", "member", "others", F.explode(blocks).alias("block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        members, visitors = group[group["member"]], group[~group["member"]]
        if members.empty or visitors.empty:
            return pd.DataFrame({"node": [], "root": [], "links": []})
        a, b = visitors["node"].to_numpy(), members["node"].to_numpy()
        near = (_unit(visitors["embedding"]) @ _unit(members["embedding"]).T >= similarity) & (a[:, None] != b)
        count = near @ members["copies"].to_numpy()
        # A member that does not visit the visitor's cell meets it only here.
        count_back = visitors["copies"].to_numpy() @ (near & ~_visits_back(visitors, members))
        seen, found = near.any(axis=1), near.any(axis=0)
        near, n = near[np.ix_(seen, found)], int(seen.sum())
        nodes = np.concatenate([a[seen], b[found]])
        links = nodes[:, None] == nodes
        links[:n, n:] |= near
        links[n:, :n] |= near.T
        return pd.DataFrame({"node": nodes, "root": smallest_reachable(links, nodes), "links": np.concatenate([count[seen], count_back[found]])})

    pairs = materialize(met.groupBy(*place, "block").applyInPandas(compare, "node long, root long, links long"))
    components = connected_components(pairs.select(F.col("node").alias("a"), F.col("root").alias("b")))
    summed = pairs.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(summed, "node", "left").join(components, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return (
        rows.join(known, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.98 within a label."""
    return linked_vectors(corpus_table(spark, tables_dir, "embeddings"))
