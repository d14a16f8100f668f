"""Scoring instances with a sparse model."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodspark.operators import passes

# Largest model (rows) that is broadcast for scoring.
MAX_BROADCAST_ROWS = 4_000_000

# Tasks get the passes by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(passes)


def score(instances: DataFrame, model: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace ``features`` by ``score``: the sum of model weights over every feature occurrence.

    Features missing from the model add 0 and a row without features scores
    0; no row is dropped.  A model of at most ``max_rows`` rows, as hashed
    feature ids give, is broadcast, and each row is summed where it was read.
    A larger one is joined by shuffling the occurrences.
    """
    known = model.select("feature", "weight").dropna()
    held = known.limit(max_rows + 1).toArrow()
    if held.num_rows > max_rows:
        return _joined_score(instances, known)
    return score_with(instances, {0: passes.model_of(held)})


def score_with(instances: DataFrame, models: dict[int, passes.Model] | passes.SavedModels, by: str | None = None) -> DataFrame:
    """:func:`score` with saved models or ones held on the driver; the column ``by`` names the one for each row."""
    sent = models if isinstance(models, passes.SavedModels) else instances.sparkSession.sparkContext.broadcast(models)
    carried = [f for f in instances.schema.fields if f.name != "features"]
    return instances.mapInArrow(passes.score_pass(sent, by), T.StructType([*carried, T.StructField("score", T.DoubleType())]))


def _joined_score(instances: DataFrame, model: DataFrame) -> DataFrame:
    """:func:`score` for models of any size; a row id keeps equal rows apart."""
    carried = [c for c in instances.columns if c != "features"]
    rows = instances.withColumn("_row", F.monotonically_increasing_id())
    occurrences = rows.select("_row", *carried, F.explode_outer("features").alias("feature"))
    found = occurrences.join(model, on="feature", how="left").groupBy("_row", *carried)
    return found.agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("score")).drop("_row")


def probability(score_col: Column) -> Column:
    """Logistic function of a score; 0 and 1 at the extremes, never null for a number."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score_col))


def classify(score_col: Column, threshold: float = 0.0) -> Column:
    """1 when ``score > threshold``, else 0; a tie is negative (-0.0 included)."""
    return (score_col > F.lit(threshold)).cast("int")


def apply_model(instances: DataFrame, model: DataFrame, threshold: float = 0.0) -> DataFrame:
    """``(file_name, line_no, doc_id, gold, score, prediction)`` for every instance."""
    scored = score(instances, model)
    return scored.select(
        "file_name",
        "line_no",
        "doc_id",
        F.col("label").alias("gold"),
        "score",
        classify(F.col("score"), threshold).alias("prediction"),
    )
