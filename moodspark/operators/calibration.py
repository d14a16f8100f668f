"""Observed probabilities for raw scores, by isotonic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_SCHEMA = "run string, step bigint, low double, high double, n bigint, positives bigint"


def _pooled() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins neighbouring steps of a run, sorted by score, until their shares of positives rise."""
    names = ["run", "step", "low", "high", "n", "positives"]

    def rows(run: str, steps: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([run] * len(steps), pa.string()), pa.array(range(1, len(steps) + 1), pa.int64())]
        kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([*columns, *[pa.array(v, t) for v, t in zip(zip(*steps, strict=True), kinds, strict=True)]], names)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, steps = None, []
        for batch in batches:
            for run, low, high, n, positives in zip(*(batch[c].to_pylist() for c in ("run", "low", "high", "n", "positives")), strict=True):
                if run != current:
                    if steps:
                        yield rows(current, steps)
                    current, steps = run, []
                while steps and steps[-1][3] * n >= positives * steps[-1][2]:
                    low, _, more, right = steps.pop()
                    n, positives = n + more, positives + right
                steps.append((low, high, n, positives))
        if steps:
            yield rows(current, steps)

    return pool


def calibrate(pred: DataFrame) -> DataFrame:
    """The rising function of the score that fits the gold classes best, for every run, as steps.

    Equal scores are counted together first.  Ranges of scores are then pooled
    in parallel, and what is left of a run once more as a whole: pooling
    neighbours early doesn't change the result.  Shares that rise strictly need
    ever larger counts, so a range of N rows leaves fewer than N^(2/3) steps.
    """
    scores = pred.groupBy("run", (F.col("score") + F.lit(0.0)).alias("low"))  # folds -0.0 into 0.0
    scores = scores.agg(F.count("*").alias("n"), F.count_if(F.col("gold") == 1).alias("positives")).withColumn("high", F.col("low"))
    ranges = scores.repartitionByRange("run", "low").sortWithinPartitions("run", "low").mapInArrow(_pooled(), STEPS_SCHEMA)
    steps = ranges.repartition("run").sortWithinPartitions("run", "low").mapInArrow(_pooled(), STEPS_SCHEMA)
    return steps.withColumn("probability", F.col("positives") / F.col("n"))
