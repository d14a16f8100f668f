"""Document quality by Bradley-Terry ranking of labelled pairs.

A document's strength is a weighted sum of text features.  The weights come
from preference pairs, a good document over a bad one, by logistic loss on the
difference of their features.  Every labelled document is in some pairs.  The
threshold is the quantile of all their strengths that leaves the labelled share
of bad documents below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.training import learning_rows
from moodspark.llm.words import array_slices, byte_view, word_hashes
from moodspark.operators.datasets import HASH_CHUNK_SHIFT, number_rows

#: Preference pairs of each document of the larger class; those of the smaller one have at least as many.
PARTNERS = 4
#: Newton steps of the fit, at most, and the decay of its weights.
STEPS, DECAY = 30, 1e-3
#: Quantiles of all strengths of a class, between which the threshold is set.
QUANTILES = 10_001

#: Groups of bytes whose shares describe a text.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-", b"#$%&*@^~+=", b"|<>[]{}\\/_`", b" \t\r", b"\n"]
_GROUP = np.full(256, len(_GROUPS))
for _number, _members in enumerate(_GROUPS):
    _GROUP[list(_members)] = _number
#: Distances, in words, at which a repeated pair of words is looked for.
_LAGS = (1, 2, 3, 4, 6, 8, 12, 16)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte groups, word length, repeated words and pairs, and length."""
    data, offsets = byte_view(texts)
    hashes, words = word_hashes(texts)
    n, length, count = len(offsets) - 1, np.diff(offsets), np.diff(words)
    owner = np.repeat(np.arange(n), length)
    shares = np.bincount(owner * (len(_GROUPS) + 1) + _GROUP[data], minlength=n * (len(_GROUPS) + 1)).reshape(n, -1)[:, :-1]
    shares = np.sqrt(shares / np.maximum(length, 1)[:, None])
    speaker = np.repeat(np.arange(n), count)

    def repeated(values: np.ndarray, lag: int) -> np.ndarray:
        same = (values[lag:] == values[:-lag]) & (speaker[lag : len(values)] == speaker[: max(len(values) - lag, 0)])
        return np.bincount(speaker[lag : len(values)][same], minlength=n)

    pairs = hashes[:-1] * np.uint64(31) + hashes[1:]
    again = sum(repeated(pairs, lag) for lag in _LAGS) if len(pairs) else np.zeros(n)
    twice = repeated(hashes, 1) if len(hashes) else np.zeros(n)
    some = np.maximum(count, 1)
    rest = [np.sqrt(twice / some), np.sqrt(np.minimum(again / some, 1)), length / some / 10, np.log1p(count) / 10]
    return np.column_stack([shares, *rest])


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength at which a document counts as good."""

    weights: np.ndarray
    threshold: float


def _described(texts: DataFrame) -> DataFrame:
    """``id`` and the features ``x`` of every ``text``."""

    def describe(batches):
        for batch in batches:
            rows = [row for part in array_slices(batch.column("text")) for row in features(part).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])

    return texts.select(F.col("id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(describe, "id long, x array<double>")


def _pairs(known: DataFrame, good: int, bad: int) -> DataFrame:
    """``d``, the features of a good document less those of a bad one, for ``PARTNERS`` pairs of each in the larger class.

    Documents are numbered in the order of a hash; the larger class goes
    round the smaller one, each time from another start.
    """
    code = F.xxhash64(F.lit(3), "id")
    numbered = number_rows(known.withColumn("code", code), ["label"], ["code", "id"], chunk=F.shiftright("code", HASH_CHUNK_SHIFT))
    large, small = (1, 0) if good >= bad else (0, 1)
    size = min(good, bad)
    starts = F.explode(F.array(*[F.lit(size * turn // PARTNERS) for turn in range(PARTNERS)]))
    many = numbered.where(F.col("label") == large).select(F.col("x").alias(f"x{large}"), "n", starts.alias("start"))
    few = numbered.where(F.col("label") == small).select(F.col("x").alias(f"x{small}"), (F.col("n") - 1).alias("slot"))
    paired = many.withColumn("slot", (F.col("n") + F.col("start")) % size).join(few, "slot")
    return paired.select(F.zip_with("x1", "x0", lambda a, b: a - b).alias("d"))


def _preferences(pairs: DataFrame, width: int) -> np.ndarray:
    """Weights under which the good document of each pair wins, by Newton steps; tasks send sums of ``width`` squared numbers."""
    weights = np.zeros(width)
    for _ in range(STEPS):

        def slopes(batches, weights=weights):
            total = np.zeros((width + 1, width + 1))
            for batch in batches:
                d = batch.column("d").flatten().to_numpy().reshape(-1, width)
                lost = 1 / (1 + np.exp(np.clip(d @ weights, -30, 30)))
                total[:width, :width] += (d * (lost * (1 - lost))[:, None]).T @ d
                total[width, :width] -= lost @ d
                total[width, width] += len(d)
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

        total = sum(np.array(r.sums) for r in pairs.mapInArrow(slopes, "sums array<double>").collect()).reshape(width + 1, -1)
        n = total[width, width]
        bend = total[:width, :width] / n + DECAY * np.eye(width)
        change = np.linalg.solve(bend, total[width, :width] / n + DECAY * weights)
        weights = weights - change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def _fit(known: DataFrame, bad_share: float) -> Ranking:
    """Fit on all rows of ``id``, ``label`` and ``x``."""
    width = features(pa.array([""])).shape[1]
    known = known.persist(StorageLevel.MEMORY_AND_DISK)
    pairs = None
    try:
        good, bad = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
        if not good or not bad:
            return Ranking(np.zeros(width), 0.0)
        pairs = _pairs(known, good, bad).persist(StorageLevel.MEMORY_AND_DISK)
        weights = _preferences(pairs, width)
        products = F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b)
        strength = F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
        ranks = np.linspace(0, 1, QUANTILES).tolist()
        found = known.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.percentile_approx(strength, ranks, 100_000).alias("at")).collect()
        of = {r.label: np.array(r["at"]) for r in found}
        values, place = np.unique(np.r_[of[1], of[0]], return_inverse=True)
        share = np.bincount(place, np.repeat([1 - bad_share, bad_share], QUANTILES)) / QUANTILES
        at = int(np.searchsorted(np.cumsum(share), bad_share))
        near = values[max(at - 1, 0) : at + 2]
        return Ranking(weights, float((near.min() + near.max()) / 2))
    finally:
        known.unpersist()
        if pairs is not None:
            pairs.unpersist()


def learn(labelled: DataFrame, bad_share: float) -> Ranking:
    """Fit on all rows of ``id``, ``text`` and ``label``; with labels of one class only, every document scores 0.5."""
    labels = labelled.select(F.col("id").cast("long"), "label").distinct()
    return _fit(_described(labelled).join(labels, "id"), bad_share)


def quality_score(text: Column, ranking: Ranking) -> Column:
    """The chance, 0 to 1, that the text beats one at the threshold; null and empty texts are scored alike."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        strength = [features(part) @ ranking.weights for part in array_slices(texts)]
        each = np.concatenate(strength) if strength else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(each - ranking.threshold, -500, 500))))

    return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> Ranking:
    """Learn from all rows of ``labels`` outside the held-out third; only features meet the labels, not texts."""
    usable = labels.where(learning_rows(id_col, 3, 1) & F.col("quality").isNotNull())
    bad_share = usable.agg(F.avg((F.col("quality") == 0).cast("double"))).first()[0] or 0.0
    known = usable.select(F.col(id_col).cast("long").alias("id"), F.col("quality").cast("int").alias("label")).distinct()
    texts = docs.where(learning_rows(id_col, 3, 1)).select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    return _fit(_described(texts).join(known, "id"), bad_share)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ranking = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", (~learning_rows("doc_id", 3, 1)).alias("held_out"), quality_score(F.col("text"), ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
