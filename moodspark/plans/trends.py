"""What saved models say about posts over time: disagreement by day, sentiment by topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodspark.functions.columns import with_columns_once
from moodspark.functions.features import featurize, simple_lower
from moodspark.functions.keys import utc_day
from moodspark.functions.text import clean_text, hashtags
from moodspark.operators.posts import is_complete, is_language
from moodspark.operators.scoring import classify, score
from moodspark.plans.evaluation import DEFAULT_RUN, OTHER_RUN, run_model
from moodspark.plans.tables import table


def _dated_posts(spark: SparkSession, root: str) -> DataFrame:
    """Complete English posts with the UTC ``day`` they were written; those with an unreadable date are left out."""
    posts = table(spark, root, "tweets").where(is_complete() & is_language("en"))
    return with_columns_once(posts, {"day": utc_day(F.col("created_at"))}).where("day is not null")


def _features() -> Column:
    return featurize(clean_text(F.col("text")))


def model_drift_by_day(spark: SparkSession, root: str, a: str = DEFAULT_RUN, b: str = OTHER_RUN) -> DataFrame:
    """Daily share of posts that two saved runs put in different classes, to watch a retrained model."""
    posts = with_columns_once(_dated_posts(spark, root).select("day", "text"), {"features": _features()}).drop("text")
    first = score(posts.withColumn("again", F.col("features")), run_model(spark, root, a))
    both = score(first.select("day", classify(F.col("score")).alias("other"), F.col("again").alias("features")), run_model(spark, root, b))
    days = both.groupBy("day").agg(F.count("*").alias("posts"), F.count_if(F.col("other") != classify(F.col("score"))).alias("differing"))
    return days.withColumn("share", F.col("differing") / F.col("posts"))


def hashtag_sentiment(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """How people feel about each topic: monthly share of positive posts per hashtag, and its change.

    A post received several times counts as it was first received.  ``change``
    compares with the topic's latest earlier month that has posts.
    """
    received = F.struct("received_at", "file_name", "line_no", "day", "text")
    posts = _dated_posts(spark, root).groupBy("id").agg(F.min(received).alias("post")).select("post.day", "post.text")
    topics = F.array_distinct(F.transform(hashtags(F.col("text")), simple_lower))
    tagged = with_columns_once(posts, {"topics": topics}).where(F.size("topics") > 0)
    month = F.substring(F.col("day").cast("string"), 1, 7).alias("month")
    scored = score(tagged.select("topics", month, _features().alias("features")), run_model(spark, root, run))
    each = scored.select(F.explode("topics").alias("topic"), "month", classify(F.col("score")).alias("positive"))
    months = each.groupBy("topic", "month").agg(F.count("*").alias("posts"), F.sum("positive").alias("positives"))
    months = months.withColumn("share", F.col("positives") / F.col("posts"))
    return months.withColumn("change", F.col("share") - F.lag("share").over(Window.partitionBy("topic").orderBy("month")))
