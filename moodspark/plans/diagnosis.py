"""Looking into trained models and their labels: what weights mean, how models age, which labels are doubtful."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions.keys import year_of
from moodspark.operators import datasets as ds
from moodspark.operators import training as tr
from moodspark.operators.feature_stats import gram_dictionary
from moodspark.operators.scoring import probability, score_with
from moodspark.plans.instances import balance_and_split, featurize_tagged, instances, tagged
from moodspark.session import work_path
from moodspark.sources.formats import model_line, read_instances

EPOCHS, LR, REG = 3, 0.002, 0.0001
FOLDS = 5


def explain_weights(spark: SparkSession, root: str, epochs: int = EPOCHS, lr: float = LR, reg: float = REG) -> DataFrame:
    """The character grams of the labelled posts with the weight that training gives their hashed feature.

    ``sharing`` tells how many other grams have the same feature, whose
    weight then can't be told apart.
    """
    model = tr.train_gd(featurize_tagged(spark, root).withColumn("label", (F.col("label") == "pos").cast("int")), epochs, lr, reg)
    grams = gram_dictionary(tagged(spark, root).select("text", (F.col("label") == "1").alias("positive")))
    return grams.join(model, "feature").select("gram", "feature", "weight", "occurrences", "positive", "sharing")


def accuracy_across_years(
    spark: SparkSession, root: str, epochs: int = EPOCHS, lr: float = LR, reg: float = REG, out: str | None = None
) -> DataFrame:
    """Accuracy of each year's model on the held-out rows of every year, to see how models age.

    Below ``out`` it writes the ``instances`` by batch, class and split, which
    training and testing read, and the ``models`` by year as
    '(feature,weight)' lines.  All years train in the same passes, and each row
    feeds only its own year's model.
    """
    out = out or work_path(spark, "years")
    balance_and_split(spark, root, out=f"{out}/instances")
    data = read_instances(spark, f"{out}/instances").withColumn("year", year_of(F.col("batch")))
    present = data.select("year", "split").distinct().collect()  # two rows a year
    years = sorted({r.year for r in present})
    names = F.array(*map(F.lit, years)).cast("array<string>")
    rows = data.select("split", (F.array_position(names, F.col("year")) - 1).cast("int").alias("draw"), F.col("label").cast("double").alias("y"), "features")
    learners = {years.index(r.year): [years.index(r.year)] for r in present if r.split == "train"}
    models, saved = tr.train_groups(rows.where("split = 'train'").drop("split"), learners, epochs, lr, reg, f"{out}/training")
    lines = saved.select(F.get(names, F.col("cfg").cast("int")).alias("year"), model_line(F.col("feature"), F.col("weight")).alias("value"))
    lines.write.mode("overwrite").partitionBy("year").text(f"{out}/models")
    counts = [(years[a], years[b], n, right) for a, b, n, right in tr.correct_by_group(rows.where("split = 'test'"), models)]
    found = spark.createDataFrame(counts, "train_year string, test_year string, n bigint, correct bigint")
    return found.withColumn("accuracy", F.col("correct") / F.col("n"))


def suspect_labels(spark: SparkSession, root: str, epochs: int = EPOCHS, lr: float = LR, reg: float = REG) -> DataFrame:
    """Instances whose label is probably wrong, each judged by a model that never saw its features.

    Rows are dealt to five folds by a hash of their features, so copies stay
    together.  Each fold's model learns from the balanced rows of the other
    four.  A negative row is suspect when it looks at least as positive as
    positive rows do on average, and the other way round.
    """
    code = F.conv(F.substring(F.md5(F.array_join(F.col("features").cast("array<string>"), " ")), 1, 8), 16, 10)
    placed = ds.positions(instances(spark, root)).withColumn("fold", (code.cast("bigint") % FOLDS).cast("int"))
    learners = {fold: [other for other in range(FOLDS) if other != fold] for fold in range(FOLDS)}
    kept = placed.where("kept").select(F.col("fold").alias("draw"), F.col("label").cast("double").alias("y"), "features")
    models, _ = tr.train_groups(kept, learners, epochs, lr, reg)
    scored = score_with(placed.select("file_name", "line_no", "doc_id", "label", "fold", "features"), models, by="fold")
    chance = probability(F.col("score"))
    means = scored.agg(F.avg(F.when(F.col("label") == 1, chance)).alias("p"), F.avg(F.when(F.col("label") == 0, chance)).alias("n")).first()
    if means.p is None or means.n is None:
        return scored.withColumn("suspect", F.lit(False))
    return scored.withColumn("suspect", F.when(F.col("label") == 0, chance >= means.p).otherwise(chance <= means.n))
