"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiuslens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected ``links`` (a, b); a component is named by its
    smallest node.

    Each step ties the neighbours of a node to the smallest of them, first the larger ones, then the
    smaller ones, until every node hangs on its component's smallest. Steps grow with the logarithm
    of the longest chain; the table never has more rows than the links.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    digest_of = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    state = digest_of(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        tied = up.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = materialize(tied.select(F.col("e.a").alias("a"), F.col("e.low").alias("b")).where("a <> b").distinct())
        now = digest_of(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def smallest_reachable(links: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest of ``nodes`` that it reaches."""
    root = np.zeros(len(nodes), nodes.dtype)
    seen = np.zeros(len(nodes), bool)
    for i in np.argsort(nodes, kind="stable"):
        if not seen[i]:
            reached = links[i].copy()
            reached[i] = True
            front = reached
            while front.any():
                new = links[front].any(axis=0) & ~reached
                reached |= new
                front = new
            root[reached] = nodes[i]
            seen |= reached
    return root
