"""Nearest neighbours by collision counting over single random projections.

Every row is projected onto single random directions, each kept as a sorted
array.  A query opens a window around its own projection in every array and
widens all windows step by step (virtual rehashing).  Rows that lie in the
windows of enough arrays are verified by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodspark.llm.vectors import matrix, usable

#: Random projections, and the share of windows that a row must lie in to be verified.
PROJECTIONS, SHARE = 64, 0.6
#: Each query's search stops once a neighbour as far as its k-th nearest would have been verified with this chance.
CHANCE = 0.99
#: Rows of a block, and how many of them (one in) set the width of a query's first windows.
ROWS, PROBED = 16_384, 16
#: Windows grow by this factor at most.
GROWTH = 1.25


def _reach() -> float:
    """Half a window's width, in distances, at which a row that far away passes with ``CHANCE``."""
    normal, need = NormalDist(), SHARE * PROJECTIONS
    p = SHARE
    while PROJECTIONS * p - normal.inv_cdf(CHANCE) * (PROJECTIONS * p * (1 - p)) ** 0.5 < need:
        p += 0.001
    return normal.inv_cdf((1 + p) / 2)


class _Block:
    """Rows with their sorted projections, which answer one query after another."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        self.directions = np.random.default_rng(11).normal(size=(x.shape[1], PROJECTIONS))
        projected = (x @ self.directions).T
        order = np.argsort(projected, axis=1)
        self.low, self.high = projected.min() - 1, projected.max() + 1
        # the arrays lie end to end, so that one search finds the windows of all
        self.starts = np.arange(PROJECTIONS) * (self.high - self.low)
        self.values = (np.take_along_axis(projected, order, axis=1) - self.low + self.starts[:, None]).ravel()
        self.order = order.ravel()

    def _places(self, at: np.ndarray, side: str) -> np.ndarray:
        return np.searchsorted(self.values, np.clip(at, self.low, self.high) - self.low + self.starts, side)

    def _distances(self, rows: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.x[rows] - query) ** 2).sum(axis=1))

    def nearest(self, own: int, query: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows but those of the id ``own``."""
        n = len(self.x)
        probe = self._distances(slice(0, max(k + 1, n // PROBED)), query)
        width = reach * float(np.partition(probe, min(1, len(probe) - 1))[:2].max()) or 1e-9
        at = query @ self.directions
        hits = np.zeros(n, np.int64)
        waiting = self.ids != own
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        left = right = self._places(at - width, "left")
        while True:
            lower, upper = self._places(at - width, "left"), self._places(at + width, "right")
            fresh = [self.order[a:b] for a, b in zip(np.r_[lower, right], np.r_[left, upper], strict=True)]
            hits += np.bincount(np.concatenate(fresh), minlength=n)
            left, right = lower, upper
            passed = np.flatnonzero((hits >= SHARE * PROJECTIONS) & waiting)
            waiting[passed] = False
            rows, distances = np.r_[rows, passed], np.r_[distances, self._distances(passed, query)]
            # no window has to be wider than this to hold the k-th nearest
            enough = np.partition(distances, k - 1)[k - 1] * reach if len(distances) >= k else np.inf
            if enough <= width or (right - left).sum() == n * PROJECTIONS:
                break
            width = min(width * GROWTH, enough)
        best = np.lexsort((self.ids[rows], distances))[:k]
        return self.ids[rows[best]], distances[best]


def _search(k: int):
    """Answers the queries of each block, which follow its rows, as they arrive."""
    reach = _reach()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, block = None, [], None
        for batch in batches:
            keys = list(zip(batch["r"].to_pylist(), batch["size"].to_pylist(), batch["asked"].to_pylist(), strict=True))
            starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
                run = batch.slice(a, b - a)
                if keys[a][:2] != part:
                    part, held, block = keys[a][:2], [], None
                if not keys[a][2]:
                    held.append(run)
                    continue
                if held:
                    table = pa.Table.from_batches(held)
                    held, block = [], _Block(table["vec_id"].to_numpy(), matrix(table["embedding"]))
                if block is None:
                    continue
                ids = run["vec_id"].to_numpy()
                found = [block.nearest(i, x, k, reach) for i, x in zip(ids, matrix(run["embedding"]), strict=True)]
                query = np.repeat(ids, [len(near) for near, _ in found])
                near, score = (np.concatenate(v) for v in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    vectors: DataFrame, asked: F.Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``asked`` marks, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the exact
    distance), nearest first and ties to the smaller id.  All rows are indexed,
    each in one block, and the queries pass through every block.  Rows without an id, and
    vectors that are null, all zero or hold null or non-finite numbers, take no
    part; vectors of different lengths never meet.  Repeated ids are one row
    in the result for each distinct distance.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = rows.where(usable(rows, "embedding") & F.col("vec_id").isNotNull())
    blocks = -(-rows.count() // ROWS) or 1
    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int")
    held = rows.select("vec_id", "embedding", F.lit(False).alias("asked"), block.alias("r"))
    wanted = rows.where("asked").select("vec_id", "embedding", "asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("r"))
    met = held.unionByName(wanted).withColumn("size", F.size("embedding"))
    met = met.repartitionById(blocks, F.col("r")).sortWithinPartitions("r", "size", "asked")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score double").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
