"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors with cosine c lie at squared distance 2 - 2c.  A rotation
followed by a split into blocks spreads that distance over the blocks, so at
least one block holds no more than its proportional share.  Each block is
joined under that budget: vectors in the same cell of the block's shifted grid
are compared, and the union over blocks and rotations is verified on the
original vectors in double precision.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.graph import components, spanning_forest
from moodspark.llm.runs import mapped
from moodspark.llm.store import stored
from moodspark.llm.vectors import matrix, usable

#: Dimensions of a block, and the least number of rotations and of blocks over all of them.
#: A pair right at a cosine of 0.95 is missed with a chance below one in a thousand.
BLOCK, ROTATIONS, BLOCKS = 8, 4, 32
#: Width of a cell, in standard deviations of a rotated unit vector's coordinate.
WIDTH = 2.0
#: Cells with more vectors than this are compared in parts, by several tasks.
PART_VECTORS = 2048


def _rotations(dimensions: int) -> int:
    """Short vectors have few blocks in a rotation, so they take more rotations."""
    return max(ROTATIONS, -(-BLOCKS // -(-dimensions // BLOCK)))


@cache
def _grid(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Random rotations side by side, and each coordinate's shift of the grid."""
    random = np.random.default_rng(dimensions)
    turns = [np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0] for _ in range(_rotations(dimensions))]
    return np.concatenate(turns, axis=1), random.random(dimensions * _rotations(dimensions))


def _blocks(dimensions: int) -> list[slice]:
    """The coordinates of every block of every rotation."""
    return [
        slice(r * dimensions + at, r * dimensions + min(at + BLOCK, dimensions))
        for r in range(_rotations(dimensions))
        for at in range(0, dimensions, BLOCK)
    ]


def _cells(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated coordinates, and the cell of every vector in every block as one number."""
    dimensions = unit.shape[1]
    turn, shift = _grid(dimensions)
    rotated = unit @ turn
    steps = np.floor(rotated * (dimensions**0.5 / WIDTH) + shift).astype(np.int64).astype(np.uint64)
    odd = np.random.default_rng(1).integers(1, 2**62, BLOCK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    cells = np.empty((len(unit), len(_blocks(dimensions))), np.uint64)
    for b, block in enumerate(_blocks(dimensions)):
        own = steps[:, block]
        cells[:, b] = (own * odd[: own.shape[1]]).sum(axis=1) * np.uint64(1_000_003) + np.uint64(b * 7919 + dimensions)
    return rotated, cells.view(np.int64)


def _deal(batches):
    """One row per vector and block, with the cell."""
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy()
        for d in np.unique(sizes):
            same = batch.filter(pa.array(sizes == d))
            for at in range(0, same.num_rows, 4096):
                part = same.slice(at, 4096)
                x = matrix(part.column("embedding"))
                _, cells = _cells(x / np.linalg.norm(x, axis=1, keepdims=True))
                for b in range(cells.shape[1]):
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells[:, b]), pa.array(np.full(len(x), b))], [*part.schema.names, "cell", "block"])


def _links(cosine: float):
    """Links inside cells: per vector the number of its partners, and a spanning forest of them."""
    budget = 2 - 2 * cosine

    def compare(table: pa.Table) -> pa.Table | None:
        keys = table["part"].to_numpy()
        starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        mine, low, high, block = (table[c].to_numpy() for c in ("mine", "low", "high", "block"))
        out = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a < 2:
                continue
            x = matrix(table["embedding"].slice(a, b - a))
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            fast = unit.astype(np.float32)
            found = []
            for at in range(0, len(x), 1024):
                i, j = np.nonzero(fast[at : at + 1024] @ fast.T >= cosine - 1e-4)
                i += at
                # the parts of a large cell meet in pairs: a pair of one part counts where that part meets itself
                fit = (i < j) & ((mine[a + i] != mine[a + j]) | (low[a] == high[a]))
                found.append((i[fit], j[fit]))
            i, j = (np.concatenate(v) for v in zip(*found, strict=True))
            if not len(i):
                continue
            exact = (x[i] * x[j]).sum(axis=1) / np.sqrt((x[i] ** 2).sum(axis=1) * (x[j] ** 2).sum(axis=1))
            i, j, exact = i[exact >= cosine], j[exact >= cosine], exact[exact >= cosine]
            # count a pair once: in the first block where both share a cell within the block's share of the distance
            rows, place = np.unique(np.r_[i, j], return_inverse=True)
            rotated, cells = _cells(unit[rows])
            p, q = place[: len(i)], place[len(i) :]
            first = np.full(len(i), -1)
            for k, s in enumerate(_blocks(x.shape[1])):
                todo = np.flatnonzero((first < 0) & (cells[p, k] == cells[q, k]))
                apart = ((rotated[p[todo], s] - rotated[q[todo], s]) ** 2).sum(axis=1)
                first[todo[apart <= budget * (s.stop - s.start) / x.shape[1] + 1e-12]] = k
            own = first == block[a]
            i, j, exact = i[own], j[own], exact[own]
            if not len(i):
                continue
            n = np.bincount(i, copies[a + j], len(x)) + np.bincount(j, copies[a + i], len(x))
            some = np.flatnonzero(n)
            tree = spanning_forest(len(x), i, j, exact)
            out.append((np.r_[ids[a + some], ids[a + i[tree]]], np.r_[np.full(len(some), -1), ids[a + j[tree]]], np.r_[n[some], np.zeros(len(tree))], np.r_[np.zeros(len(some), bool), np.ones(len(tree), bool)]))
        if not out:
            return None
        a, b, n, link = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"a": a, "b": b.astype(np.int64), "n": n.astype(np.int64), "link": link})

    return mapped(compare, "part")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors linked by a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (whether it is that one).  Vectors that are null, all zero or hold
    null or non-finite numbers link with nothing, and so do vectors of different
    lengths.  Equal vectors are searched once and count as many links as they
    are.  A row without an id keeps its null id and is kept.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    fit = usable(rows, "embedding") & F.col("vec_id").isNotNull()
    rows = rows.withColumns({f"k{s}": F.when(fit, F.xxhash64(F.lit(s), "embedding")) for s in (1, 2)})
    unique = rows.where(fit).groupBy("k1", "k2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min("embedding").alias("embedding"))
    unique = stored(unique, "vectors")
    dealt = unique.select(F.col("first").alias("vec_id"), "copies", "embedding")
    kind = dealt.schema["embedding"].dataType.simpleString()
    dealt = dealt.mapInArrow(_deal, f"vec_id long, copies long, embedding {kind}, cell long, block long")
    sizes = dealt.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART_VECTORS).cast("int")
    spread = dealt.join(sizes, "cell").withColumns({"parts": parts, "mine": F.pmod(F.xxhash64("vec_id"), parts).cast("int")})
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = spread.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    spread = spread.withColumn("part", F.xxhash64("cell", "low", "high")).drop("cell", "size", "parts", "other")
    found = spread.repartition("part").sortWithinPartitions("part").mapInArrow(_links(cosine), "a long, b long, n long, link boolean")
    found = stored(found, "vector-links")
    ends = found.where("not link").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    # a partner counted from either side: each pair adds to both of its vectors in the task that finds it
    linked = components(found.where("link").select("a", "b"))
    groups = unique.drop("embedding").join(ends, "first", "left").join(linked, F.col("first") == F.col("node"), "left")
    groups = groups.where("copies > 1 or n is not null")
    groups = groups.select("k1", "k2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("c"))
    out = rows.drop("embedding").join(groups, ["k1", "k2"], "left")
    component = F.coalesce("c", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
