"""Statistics of feature ids over instances ``(doc_id, label, features)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodspark.functions.features import char_ngrams, hash_gram, simple_lower
from moodspark.functions.keys import year_of

DISTINCT_RSD = 0.01


def feature_frequency(instances: DataFrame) -> DataFrame:
    """Per feature: ``occurrences`` (repeats counted) and ``docs`` (rows holding it).

    Each row's features are sorted, and the first of every run of equal ones
    stands for the row, so one scan and one partial-then-final aggregate give
    both counts.
    """
    rows = instances.select(F.explode(F.array(F.array_sort("features"))).alias("sorted"))
    occurrences = rows.select(F.posexplode("sorted").alias("at", "feature"), "sorted")
    first = (F.col("at") == 0) | ~F.col("feature").eqNullSafe(F.get("sorted", F.col("at") - 1))
    return occurrences.select("feature", first.alias("first")).groupBy("feature").agg(
        F.count("*").alias("occurrences"), F.count_if("first").alias("docs")
    )


def feature_occurrences(instances: DataFrame) -> DataFrame:
    """Occurrences per feature, with a partial aggregate before the exchange."""
    return (
        instances.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").cast("bigint").alias("occurrences"))
    )


def top_features(instances: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` features with most occurrences, ties by smaller id, ranked 1..k."""
    counts = feature_occurrences(instances)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("feature").asc())
    top = counts.orderBy(F.col("occurrences").desc(), F.col("feature").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "occurrences")


def distinct_features_by_year(instances: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per year of the doc id: exact line count and a HyperLogLog estimate of distinct features."""
    rows = instances.select(year_of(F.col("doc_id")).alias("year"), "features")
    lines = rows.groupBy("year").agg(F.count("*").alias("lines"))
    distinct = (
        rows.select("year", F.explode("features").alias("feature"))
        .groupBy("year")
        .agg(F.approx_count_distinct("feature", rsd).cast("double").alias("distinct_features"))
    )
    return lines.join(distinct, on="year", how="left").select(
        "year", "lines", F.coalesce("distinct_features", F.lit(0.0)).alias("distinct_features")
    )


def heavy_features(instances: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Features holding at least ``min_share`` of all occurrences, with their share.

    Feature ids are hashed into a bounded space, so per-feature counts are a
    bounded partial-then-final aggregate and the shares are exact.
    """
    counts = feature_occurrences(instances)
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    if total == 0:
        return counts.select("feature", F.lit(0.0).alias("share")).limit(0)
    return counts.where(F.col("occurrences") >= F.lit(min_share * total)).select(
        "feature", (F.col("occurrences") / F.lit(float(total))).alias("share")
    )


def gram_dictionary(texts: DataFrame) -> DataFrame:
    """The character grams behind hashed features, from rows ``(text, positive)``.

    One row per distinct gram: its ``feature``, its ``occurrences``, how many
    of them are in positive rows, and in ``sharing`` how many other grams have
    the same feature.  Occurrences are summed before any exchange, so frequent
    grams cost no more than rare ones.
    """
    grams = texts.select(F.explode(char_ngrams(simple_lower(F.col("text")))).alias("gram"), "positive")
    counts = grams.groupBy("gram").agg(F.count("*").alias("occurrences"), F.count_if("positive").alias("positive"))
    others = F.count("*").over(Window.partitionBy("feature")) - 1
    return counts.withColumn("feature", hash_gram(F.col("gram"))).withColumn("sharing", others)
