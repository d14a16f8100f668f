"""Bounded samples of labelled documents, and small logistic fits on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learning_rows(id_col: str, folds: int, held_out: int) -> Column:
    """True for rows that may be learned from: crc32 of the id as text, modulo ``folds``, is not ``held_out``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds != held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents per class, chosen by a hash of the id.

    The chosen labels are bounded, so they are broadcast to the documents.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64(F.lit(3), "_id")
    chosen = [known.where(F.col("label") == c).orderBy(order, "_id").limit(rows) for c in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1])
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select(F.col("_id").alias("id"), "text", "label")


def logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression without intercept, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + decay * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + decay * np.eye(len(w))
        change = np.linalg.solve(bend, slope)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w
