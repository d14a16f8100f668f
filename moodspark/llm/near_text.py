"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents are compared by the Jaccard similarity of their sets of five
consecutive lower-cased words.  Every tree sends each document down a path of
minwise tokens: at each node the documents that share the next minwise token
stay together.  A node is compared exhaustively as soon as it is small, so
rare tokens settle after one step and common ones branch further.  Trees are
independent, so a pair that one tree separates meets in another.  Paths end
before too many pairs would be separated by all trees; what is still large then
is compared in parts that meet in pairs.

Links are confirmed on the full shingle sets, first those that join what looks
alike at the lowest cost: a spanning forest per node.  Where one of them fails,
everything it was to join is compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.graph import joined, lowest_reachable, spanning_forest
from moodspark.llm.runs import mapped, pairs_within
from moodspark.llm.store import stored, temporary_tables
from moodspark.llm.words import mix, shingle_sets, slices

#: Independent trees at least, and the chance that a pair right at the wanted similarity meets in none of them.
TREES, MISSED = 10, 0.001
#: A node of at most this many documents is compared exhaustively.
NODE_DOCUMENTS = 128
#: Minwise values per document; a path uses them in full, a comparison their last byte.
SKETCH = 128
#: Shared reference documents in every part of a node that no path splits, and documents of its parts that meet in pairs.
ANCHORS, PART_DOCUMENTS = 8, 512
#: Estimates this far below the wanted similarity are still confirmed (three standard errors).
SLACK = 3 * (0.85 * 0.15 / SKETCH) ** 0.5

_FACTORS = np.random.default_rng(7).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _plan(similarity: float) -> tuple[int, int]:
    """Number of trees, and the longest path on which a pair of ``similarity`` still meets in one of them.

    A pair stays together over d tokens with a chance of similarity ** d.
    """
    similarity = min(similarity, 0.99)
    trees = min(SKETCH, max(TREES, int(np.ceil(np.log(MISSED) / np.log(1 - similarity)))))
    depth = int(np.log(1 - MISSED ** (1 / trees)) / np.log(similarity))
    return trees, min(max(depth, 1), SKETCH // trees)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and text to doc_id, size of the shingle set, a key of the set, the minwise values and their last bytes."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets = list(shingle_sets(part.column("text")))
            size = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(size)
            keys: list[bytes | None] = [None] * len(sets)
            minima: list[bytes | None] = [None] * len(sets)
            sketch: list[bytes | None] = [None] * len(sets)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                starts = np.r_[0, np.cumsum(size[full])[:-1]]
                key = np.stack([np.add.reduceat(every, starts), np.add.reduceat(mix(every), starts)], axis=1)
                values = np.empty((len(full), SKETCH), np.uint32)
                for k, factor in enumerate(_FACTORS):
                    values[:, k] = np.minimum.reduceat(((every * factor) >> np.uint64(32)).astype(np.uint32), starts)
                for i, row, value in zip(full, key, values, strict=True):
                    keys[i], minima[i], sketch[i] = row.tobytes(), value.tobytes(), value.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), *(pa.array(x, pa.binary()) for x in (keys, minima, sketch))],
                ["doc_id", "n_shingles", "set_key", "minima", "sketch"],
            )


def _node_links(floor: float):
    """Links of the most similar documents inside each node: a spanning forest of those above ``floor``.

    Only documents of different components and different sides are compared.
    ``cluster`` names the documents that a tree of the forest joins; the same
    documents have the same name in every node.
    """

    def links(table: pa.Table) -> pa.Table:
        keys = table["node"].to_numpy()
        ids = table["doc_id"].to_numpy()
        tree, component, side = (table[c].to_numpy() for c in ("tree", "component", "side"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        found = []
        for left, right in pairs_within(keys, 200_000):
            apart = (component[left] != component[right]) & (side[left] != side[right])
            left, right = left[apart], right[apart]
            near = (sketch[left] == sketch[right]).mean(axis=1) >= floor
            left, right = left[near], right[near]
            # each tree ranks links by its own half of the sketch, so that one noisy estimate can't decide for all
            half = np.array([np.random.default_rng(t).permutation(SKETCH)[: SKETCH // 2] for t in range(tree.max() + 1)])
            own = half[tree[left]]
            rank = (np.take_along_axis(sketch[left], own, 1) == np.take_along_axis(sketch[right], own, 1)).mean(axis=1)
            found.append((left, right, rank))
        if not found:
            return None
        left, right, rank = (np.concatenate(x) for x in zip(*found, strict=True))
        kept = spanning_forest(len(keys), left, right, rank)
        left, right = left[kept], right[kept]
        low = lowest_reachable(len(keys), left, right)
        name = np.zeros(len(keys), np.uint64)
        np.add.at(name, low, mix(ids.astype(np.uint64)))
        a, b = ids[left], ids[right]
        return pa.table({"cluster": name[low[left]].view(np.int64), "a": np.minimum(a, b), "b": np.maximum(a, b)})

    return mapped(links, "node")


def _candidates(documents: DataFrame, similarity: float, floor: float) -> tuple[DataFrame, DataFrame | None]:
    """Distinct links (a < b), by cluster, that some tree brings together and whose sketches are alike.

    Also returns the rows of nodes that no path splits, if there are any: these
    are compared in parts, and ``_meetings`` brings the parts together.
    """

    with temporary_tables(documents.sparkSession) as keep:
        links, large = _branched(documents, similarity, floor)
        return keep(links.distinct(), "candidates"), None if large is None else keep(large, "large-nodes")


def _branched(documents: DataFrame, similarity: float, floor: float) -> tuple[DataFrame, DataFrame | None]:
    trees, longest = _plan(similarity)

    def token(depth: int) -> Column:
        """The minwise token that a tree takes at ``depth``: four bytes of its path."""
        return F.substring("path", 4 * depth + 1, 4)

    rows = documents.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    path = F.substring(F.col("minima"), F.col("tree") * (4 * longest) + 1, F.lit(4 * longest))
    rows = rows.select("tree", "doc_id", "sketch", path.alias("path"))
    rows = rows.withColumn("node", F.xxhash64("tree", token(0)))
    small = []
    for depth in range(1, longest + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(rows.join(sizes, "node"), "nodes")
        small.append(rows.where(F.col("size") <= NODE_DOCUMENTS).select("node", "tree", "doc_id", "sketch"))
        rows = rows.where(F.col("size") > NODE_DOCUMENTS)
        if rows.isEmpty():
            return _compare(reduce(DataFrame.unionByName, small), floor), None
        if depth < longest:
            rows = rows.drop("size").withColumn("node", F.xxhash64("node", token(depth)))
    # What no path splits is often nearly alike throughout: parts that share reference documents link most of it.
    large = rows
    rows = rows.withColumn("h", F.xxhash64("tree", "doc_id")).withColumn(
        "parts", F.ceil(F.col("size") / (NODE_DOCUMENTS - ANCHORS)).cast("int")
    )
    anchors = rows.groupBy("node", "tree", "parts", F.pmod("h", F.lit(ANCHORS)).alias("slot")).agg(
        F.min(F.struct("h", "doc_id", "sketch")).alias("x")
    )
    anchors = anchors.select("node", "tree", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "x.doc_id", "x.sketch")
    dealt = rows.select("node", "tree", F.pmod(F.xxhash64("h"), F.col("parts")).cast("int").alias("part"), "doc_id", "sketch")
    parts = dealt.unionByName(anchors).withColumn("node", F.xxhash64("node", "part")).drop("part")
    return _compare(reduce(DataFrame.unionByName, small, parts), floor), large


def _meetings(large: DataFrame, linked: DataFrame) -> DataFrame:
    """Nodes in which every two documents of different components meet, in parts of bounded size.

    The members of a node's largest component need not meet each other, so a
    node that is nearly one component costs little however large it is.
    """
    rows = large.select("node", "tree", "doc_id", "sketch").join(linked, F.col("doc_id") == F.col("node_id"), "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id")).drop("node_id")
    sizes = rows.groupBy("node", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all")).where("all > main.n")
    parts = [F.ceil(n / PART_DOCUMENTS).cast("int") for n in (F.col("main.n"), F.col("all") - F.col("main.n"))]
    sizes = sizes.select("node", F.col("main.component").alias("main"), parts[0].alias("main_parts"), parts[1].alias("rest_parts"))
    rows = rows.join(sizes, "node").withColumn("is_main", F.col("component") == F.col("main"))
    rows = rows.withColumn("mine", F.pmod(F.xxhash64("doc_id", "tree"), F.when(F.col("is_main"), F.col("main_parts")).otherwise(F.col("rest_parts"))).cast("int"))
    rest = F.sequence(F.lit(0), F.col("rest_parts") - 1)
    mine = F.col("mine")

    def meeting(kind: str, low: Column, high: Column, side: Column) -> Column:
        return F.struct(F.xxhash64("node", F.lit(kind), low, high).alias("node"), side.cast("long").alias("side"))

    with_main = F.transform(F.sequence(F.lit(0), F.col("main_parts") - 1), lambda k: meeting("main", k, mine, F.lit(-1)))
    # documents of one part are compared where the part meets itself
    with_rest = F.transform(rest, lambda k: meeting("rest", F.least(k, mine), F.greatest(k, mine), F.when(k == mine, F.col("doc_id")).otherwise((k < mine).cast("long"))))
    from_main = F.transform(rest, lambda k: meeting("main", mine, k, F.lit(-2)))
    rows = rows.withColumn("at", F.explode(F.when(F.col("is_main"), from_main).otherwise(F.concat(with_main, with_rest))))
    return rows.select("at.node", "tree", "doc_id", "sketch", "component", "at.side")


def _compare(rows: DataFrame, floor: float) -> DataFrame:
    if "side" not in rows.columns:
        rows = rows.withColumns({"component": F.col("doc_id"), "side": F.col("doc_id")})
    placed = rows.select("node", "tree", "doc_id", "sketch", "component", "side").repartition("node").sortWithinPartitions("node")
    return placed.mapInArrow(_node_links(floor), "cluster long, a long, b long")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both) and len(x) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return confirm


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two sets have in common."""
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    column = np.cumsum(np.r_[False, every[order][1:] != every[order][:-1]])
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)))
    width = max(1, 4_000_000 // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [at, at + width])
        holds = np.zeros((len(sets), int(column[high - 1]) + 1 - at), np.float32)
        holds[owner[low:high], column[low:high] - at] = 1
        both += holds @ holds.T
    return both


def _cluster_links(percent: int):
    """Links between the components of each cluster, from all its pairs of full sets."""

    def links(table: pa.Table) -> pa.Table | None:
        keys, ids, component = (table[c].to_numpy() for c in ("cluster", "doc_id", "component"))
        starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        found = []
        for at, to in zip(starts[:-1], starts[1:], strict=True):
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"].slice(at, to - at)]
            size = np.array([len(s) for s in sets])
            both = _shared(sets)
            own = component[at:to]
            near = (100 * both >= percent * (size[:, None] + size - both)) & (own[:, None] != own)
            left, right = np.nonzero(np.triu(near))
            kept = spanning_forest(to - at, left, right, np.zeros(len(left)))
            found.append((ids[at + left[kept]], ids[at + right[kept]]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return mapped(links, "cluster", 1_000)


def _confirmed(candidates: DataFrame, texts: DataFrame, percent: int, known: DataFrame | None = None) -> DataFrame:
    """Components after the links on full sets that join all documents of a cluster which any of its pairs can join.

    ``known`` has the components that earlier links have joined.
    """
    with temporary_tables(texts.sparkSession) as keep:
        pairs = candidates.select("a", "b").distinct()
        wanted = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        full = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles binary")
        full = stored(full, "shingles")
        sides = pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        sides = sides.join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        links = stored(sides.select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long"), "confirmed")

        members = candidates.select("cluster", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        linked = joined(known, links)
        members = members.join(linked, F.col("doc_id") == F.col("node"), "left")
        members = stored(members.select("cluster", "doc_id", F.coalesce("component", "doc_id").alias("component")), "members")
        # the one pair of a cluster of two has been checked
        apart = members.groupBy("cluster").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        again = members.join(apart.where("n > 2 and low < high"), "cluster", "left_semi").join(full, "doc_id")
        again = again.select("cluster", "doc_id", "component", "shingles").repartition("cluster").sortWithinPartitions("cluster")
        more = stored(again.mapInArrow(_cluster_links(percent), "a long, b long"), "links")
        return keep(joined(linked, more), "components")


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether it is that smallest one).  Documents with equal sets are
    linked and count once in the search, however many they are.  Null or blank
    texts have an empty set and link with nothing; a row without an id keeps
    its null id, links with nothing and is kept.  Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as keep:
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        signed = texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, minima binary, sketch binary")
        signed = stored(signed, "signatures")
        sets = signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
        sets = stored(sets.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min("minima").alias("minima"), F.min("sketch").alias("sketch")), "sets")
        floor = percent / 100 - SLACK
        candidates, large = _candidates(sets.select(F.col("first").alias("doc_id"), "minima", "sketch"), percent / 100, floor)
        linked = _confirmed(candidates, texts, percent)
        if large is not None:
            met = _compare(_meetings(large, linked.withColumnRenamed("node", "node_id")), floor)
            linked = _confirmed(stored(met.distinct(), "candidates"), texts, percent, linked)
        groups = sets.join(linked, F.col("first") == F.col("node"), "left")
        groups = groups.where("copies > 1 or component is not null")
        groups = groups.select("set_key", F.coalesce("component", "first").alias("component"))
        out = signed.drop("minima", "sketch").join(groups, "set_key", "left")
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        kept = F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
        return keep(out.select("doc_id", "n_shingles", component.alias("component_id"), kept), "groups")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), percent=85)
