"""From raw crawl lines to a trained and tested classifier, in steps that survive a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodspark.functions.features import featurize, simple_lower
from moodspark.functions.keys import year_of
from moodspark.operators import metrics as mt
from moodspark.operators.scoring import apply_model
from moodspark.operators.training import train_gd
from moodspark.plans.instances import balanced_examples
from moodspark.plans.tables import lexicon, table
from moodspark.session import once, work_path
from moodspark.sources.crawl import accepted, classify_crawl_lines, crawl_posts, rejected
from moodspark.sources.formats import read_instances, read_model, read_predictions, write_instances, write_model, write_predictions


def crawl_to_classifier(
    spark: SparkSession, root: str, out: str | None = None, epochs: int = 3, lr: float = 0.002, reg: float = 0.0001
) -> DataFrame:
    """Train on the labelled posts of a crawl and score its held-out posts: ``(doc_id, gold, score, prediction)``.

    Every step writes a folder below ``out`` and reads only what the steps
    before it wrote: ``decoded`` crawl lines, ``quarantine`` (rejected lines),
    ``instances`` by split, batch and class, ``model``, ``predictions`` and
    ``accuracy``.  Called again with the same ``out``, the job continues after
    its last finished step, and training after its last finished epoch; use a
    new folder for new input.  A crawl without enough posts of both classes in
    any batch gives no rows.
    """
    out = out or work_path(spark, "classifier")
    lines = table(spark, root, "crawl_lines")
    classified = classify_crawl_lines(lines)
    once(spark, f"{out}/decoded", lambda path: classified.write.mode("overwrite").parquet(path))
    decoded = spark.read.schema(classified.schema).parquet(f"{out}/decoded")
    once(spark, f"{out}/quarantine", lambda path: rejected(decoded).write.mode("overwrite").json(path))

    def write_examples(path: str) -> None:
        examples = balanced_examples(accepted(decoded), lexicon(spark, root))
        write_instances(examples.withColumn("features", featurize(F.col("text"))), path, ["split", "batch", "label"])

    instances = read_instances(spark, once(spark, f"{out}/instances", write_examples))

    def write_trained(path: str) -> None:
        write_model(train_gd(instances.where("split = 'train'"), epochs, lr, reg, path=f"{out}/training"), path)

    model = read_model(spark, once(spark, f"{out}/model", write_trained))
    test = instances.where("split = 'test'")
    once(spark, f"{out}/predictions", lambda path: write_predictions(apply_model(test, model), path))
    scored = read_predictions(spark, f"{out}/predictions")
    once(spark, f"{out}/accuracy", lambda path: mt.accuracy(scored, []).coalesce(1).write.mode("overwrite").json(path))
    return scored.withColumnRenamed("predicted", "prediction")


def held_out_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per year, how many held-out posts have a text that is also in the training data, in any year.

    ``contradicted`` counts those whose text is there with the other label.
    Texts are compared in lower case by their SHA-256.  Rows are counted by
    text, year, split and label before texts meet, so a text that very many
    posts repeat is a handful of rows.
    """
    examples = balanced_examples(crawl_posts(table(spark, root, "crawl_lines")), lexicon(spark, root))
    text = F.sha2(simple_lower(F.col("text")), 256).alias("text")
    counts = examples.groupBy(text, year_of(F.col("batch")).alias("year"), "split", "label").agg(F.count("*").alias("n"))
    labels = F.collect_set(F.when(F.col("split") == "train", F.col("label"))).over(Window.partitionBy("text"))
    test = counts.withColumn("trained", labels).where("split = 'test'")
    sums = test.groupBy("year").agg(
        F.sum("n").alias("test"),
        F.sum(F.when(F.size("trained") > 0, F.col("n")).otherwise(0)).alias("seen"),
        F.sum(F.when(F.array_contains("trained", 1 - F.col("label")), F.col("n")).otherwise(0)).alias("contradicted"),
    )
    return sums.withColumn("share", F.col("seen") / F.col("test"))
