"""Jobs over saved model tables ``(run, feature, weight)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_weights(models: DataFrame, k: int = 20) -> DataFrame:
    """Per run, the ``k`` most positive ('pos') and most negative ('neg') features."""
    pos = models.where(F.col("weight") > 0).withColumn("direction", F.lit("pos"))
    neg = models.where(F.col("weight") < 0).withColumn("direction", F.lit("neg"))
    both = pos.unionByName(neg)
    strength = F.when(F.col("direction") == "pos", F.col("weight")).otherwise(-F.col("weight"))
    w = Window.partitionBy("run", "direction").orderBy(strength.desc(), F.col("feature").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("run", "direction", "rank", "feature", "weight")
    )


def compare_models(models: DataFrame, a: str, b: str) -> DataFrame:
    """Feature by feature: both weights, ``diff = b - a`` (absent as 0) and whether signs agree."""
    wa = models.where(F.col("run") == a).select("feature", F.col("weight").alias("weight_a"))
    wb = models.where(F.col("run") == b).select("feature", F.col("weight").alias("weight_b"))
    j = wa.join(wb, on="feature", how="full")
    same = (
        F.col("weight_a").isNotNull()
        & F.col("weight_b").isNotNull()
        & (((F.col("weight_a") > 0) & (F.col("weight_b") > 0)) | ((F.col("weight_a") < 0) & (F.col("weight_b") < 0)))
    )
    return j.select(
        "feature",
        "weight_a",
        "weight_b",
        (F.coalesce("weight_b", F.lit(0.0)) - F.coalesce("weight_a", F.lit(0.0))).alias("diff"),
        F.coalesce(same, F.lit(False)).alias("same_sign"),
    )


def merge_runs(models: DataFrame, base: str, delta: str) -> DataFrame:
    """``base + delta`` by feature; a missing side counts 0."""
    from moodspark.operators.training import merge_weights

    b = models.where(F.col("run") == base).select("feature", "weight")
    d = models.where(F.col("run") == delta).select("feature", "weight")
    return merge_weights(b, d)


def average_models(models: DataFrame) -> DataFrame:
    """Mean weight over all runs present (a run lacking a feature counts 0), and ``runs`` holding it.

    The number of runs is one scalar computed first; the average is then a
    plain aggregate by feature.
    """
    n_runs = models.select(F.countDistinct("run")).first()[0] or 0
    per = models.groupBy("feature").agg(F.sum("weight").alias("_sum"), F.countDistinct("run").cast("int").alias("runs"))
    return per.select("feature", (F.col("_sum") / F.lit(float(max(n_runs, 1)))).alias("weight"), "runs")
