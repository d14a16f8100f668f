"""Connected components over link tables, and spanning forests inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodspark.llm.store import stored, temporary_tables


def lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest of the nodes ``0..n-1`` that each one reaches over the links."""
    low = np.arange(n)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if np.array_equal(before, low):
            return low


def spanning_forest(n: int, left: np.ndarray, right: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Positions of the links of a maximum-weight spanning forest of nodes ``0..n-1``.

    Every part repeatedly takes its heaviest outgoing link, so the number of
    parts at least halves per pass.  Ties go to the earlier link.
    """
    part = np.arange(n)
    order = np.lexsort((np.arange(len(left)), -weight))
    left, right = left[order], right[order]
    alive = np.arange(len(left))
    chosen = []
    while len(alive):
        a, b = part[left[alive]], part[right[alive]]
        crossing = a != b
        alive, a, b = alive[crossing], a[crossing], b[crossing]
        if not len(alive):
            break
        best = np.full(n, len(left))
        np.minimum.at(best, a, alive)
        np.minimum.at(best, b, alive)
        taken = np.unique(best[best < len(left)])
        chosen.append(taken)
        part = lowest_reachable(n, part[left[taken]], part[right[taken]])[part]
    return order[np.concatenate(chosen)] if chosen else np.zeros(0, dtype=np.int64)


def _settled(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` either has one link to a smaller node or is such a smaller node itself."""
    upper, lower = (F.struct(F.col(c).alias("node"), F.lit(own).alias("own")) for c, own in (("u", 1), ("v", 0)))
    ends = edges.select(F.inline(F.array(upper, lower))).groupBy("node").agg(F.sum("own").alias("links"), F.min("own").alias("least"))
    return not ends.agg(F.max((F.col("links") > 1) | (F.col("links") > F.col("least")))).first()[0]


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node it reaches.

    Links are rewired to ever smaller neighbours, first from each node's larger
    neighbours, then from its smaller ones, until every node points at its
    component's smallest.  Each pass is two aggregates and joins over the links;
    a node with very many links is pre-aggregated, and its join can be split.
    """
    with temporary_tables(links.sparkSession) as keep:
        edges = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
        edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        edges = stored(edges, "links")
        while not _settled(edges):
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
            larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            larger = larger.where("u <> v")
            least = larger.groupBy("u").agg(F.min("v").alias("m"))
            moved = F.inline(F.array(*[F.struct(F.col(c).alias("u"), F.col("m").alias("v")) for c in ("v", "u")]))
            edges = stored(larger.join(least, "u").select(moved).where("u <> v").distinct(), "links")
        roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
        return keep(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots), "components")


def joined(known: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components ``known`` so far after further ``links`` between ``a`` and ``b``."""
    if known is None:
        return components(links)
    if links.isEmpty():
        return known
    return components(known.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(links.select("a", "b")))
