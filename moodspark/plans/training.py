"""Training, tuning and held-out evaluation jobs over instance files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodspark.operators import datasets as ds
from moodspark.operators import training as tr
from moodspark.operators.passes import SavedModels
from moodspark.operators.scoring import apply_model as apply_model_op
from moodspark.operators.scoring import classify, score_with
from moodspark.plans.evaluation import DEFAULT_RUN, run_model
from moodspark.plans.instances import instances, parse_instances
from moodspark.plans.tables import table
from moodspark.session import once, work_path
from moodspark.sources.formats import read_model, write_model, write_predictions

#: Parts of the train split, in parts of the last, that the accuracy by size is measured on.
TRAIN_SIZES = (1, 2, 4, 8, 16, 32, 64)
HELD_OUT_LR = 0.1
HELD_OUT_EPOCHS = 3


def _instances(spark: SparkSession, root: str) -> DataFrame:
    return parse_instances(spark, root)


def train_gd(
    spark: SparkSession, root: str, epochs: int = 10, lr: float = 0.002, reg: float = 0.0, out: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Full-batch model of all instance lines; with ``out`` written as '(feature,weight)' lines."""
    model = tr.train_gd(_instances(spark, root), epochs, lr, reg, path=path)
    if out is not None:
        write_model(model, out)
    return model


def train_minibatch(
    spark: SparkSession,
    root: str,
    epochs: int = 10,
    lr: float = 0.002,
    reg: float = 0.0,
    fraction: float = 0.01,
    seed: int = 17,
    out: str | None = None,
) -> DataFrame:
    """Mini-batch model of all instance lines."""
    model = tr.train_minibatch(_instances(spark, root), epochs, lr, reg, fraction, seed)
    if out is not None:
        write_model(model, out)
    return model


def train_sgd_sharded(
    spark: SparkSession, root: str, shards: int = 1, epochs: int = 10, lr: float = 0.002, reg: float = 0.0,
    out: str | None = None,
) -> DataFrame:
    """Per-row model trained on parallel shards whose changes are averaged."""
    model = tr.train_sgd(_instances(spark, root), epochs, lr, reg, shards)
    if out is not None:
        write_model(model, out)
    return model


def train_sgd_shuffled(
    spark: SparkSession, root: str, shards: int = 64, seed: int = 17, epochs: int = 3, lr: float = 0.002,
    reg: float = 0.0001, out: str | None = None,
) -> DataFrame:
    """Per-row model trained on rows in a seeded random order, spread over many shards."""
    model = tr.train_sgd(_instances(spark, root), epochs, lr, reg, shards, order_seed=seed)
    if out is not None:
        write_model(model, out)
    return model


def train_sgd_restart(spark: SparkSession, root: str, epochs: int = 10, lr: float = 0.002, reg: float = 0.0) -> DataFrame:
    """Per-row model under the restart rule: every epoch from zero, epoch models summed."""
    return tr.train_sgd(_instances(spark, root), epochs, lr, reg, shards=1, restart=True)


def gradient(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """One full-batch gradient of all instances under a saved run."""
    return tr.gradient_table(_instances(spark, root), run_model(spark, root, run))


def gradient_step(spark: SparkSession, root: str, run: str = DEFAULT_RUN, lr: float = 0.002, reg: float = 0.0) -> DataFrame:
    """A saved run after one more full-batch step with lazy L2 decay."""
    return continue_training(spark, root, run, 1, lr, reg)


def continue_training(
    spark: SparkSession, root: str, run: str = DEFAULT_RUN, epochs: int = 1, lr: float = 0.002, reg: float = 0.0,
    out: str | None = None,
) -> DataFrame:
    """Full-batch training resumed from a saved run."""
    model = tr.train_gd(_instances(spark, root), epochs, lr, reg, start=run_model(spark, root, run))
    if out is not None:
        write_model(model, out)
    return model


# -- held-out evaluation -------------------------------------------------------


def split_instances(spark: SparkSession, root: str) -> DataFrame:
    """Instance lines balanced and split per batch, features kept."""
    return ds.balance_and_split(instances(spark, root)).select(
        "file_name", "line_no", "doc_id", "label", "features", "split"
    )


def train_and_evaluate(spark: SparkSession, root: str, model_out: str | None = None, predictions_out: str | None = None) -> DataFrame:
    """Train on the train split (3 epochs, lr 0.1), score the test split, compare with the majority class."""
    data = split_instances(spark, root)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = tr.train_gd(train, HELD_OUT_EPOCHS, HELD_OUT_LR, 0.0)
    if model_out is not None:
        write_model(model, model_out)
    pred = apply_model_op(test, model)
    if predictions_out is not None:
        write_predictions(pred, predictions_out)
    stats = pred.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("gold") == F.col("prediction")).alias("correct"),
        F.count_if(F.col("gold") == 1).alias("_pos"),
    )
    return stats.select(
        "n",
        "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        F.try_divide(F.greatest(F.col("_pos"), F.col("n") - F.col("_pos")).cast("double"), F.col("n")).alias("majority"),
    )


def accuracy_by_epoch(spark: SparkSession, root: str, epochs: int = HELD_OUT_EPOCHS, lr: float = HELD_OUT_LR) -> DataFrame:
    """Held-out accuracy of full-batch training after each epoch (a learning curve)."""
    data = split_instances(spark, root)
    test = data.where("split = 'test'")
    curve = []

    def after_epoch(epoch: int, models: SavedModels) -> None:
        curve.extend((epoch, n, correct) for _, n, correct in tr.correct_counts(test, models))

    tr.train_gd(data.where("split = 'train'"), epochs, lr, 0.0, on_epoch=after_epoch)
    counts = spark.createDataFrame(curve, "epoch int, n bigint, correct bigint")
    return counts.withColumn("accuracy", F.try_divide("correct", "n"))


def accuracy_by_train_size(
    spark: SparkSession, root: str, shards: int = 64, seed: int = 17, epochs: int = 3, lr: float = 0.01, reg: float = 0.0
) -> DataFrame:
    """Held-out accuracy of per-row training on growing parts of the train split, to see whether more posts would help.

    A part of size ``s`` has about ``s`` 64ths of the rows, and holds all smaller parts.
    """
    path = work_path(spark, "train-size")
    code = F.md5(F.concat_ws(":", "file_name", "line_no").cast("binary"))
    draw = F.conv(F.substring(code, 1, 8), 16, 10).cast("bigint") % TRAIN_SIZES[-1]
    split = split_instances(spark, root).withColumn("draw", draw)
    split.write.parquet(path)
    data = spark.read.schema(split.schema).parquet(path)
    train = data.where("split = 'train'")
    drawn = {r["draw"]: r["count"] for r in train.groupBy("draw").count().collect()}
    rows = {size: sum(n for d, n in drawn.items() if d < size) for size in TRAIN_SIZES}
    test, found = data.where("split = 'test'"), []
    for size in TRAIN_SIZES:
        config = tr.Config(cfg=size, optimizer="sgd", epochs=epochs, lr=lr, reg=reg, shards=shards)
        models, _ = tr.train_shards(train.where(F.col("draw") < size), [config], order_seed=seed)
        found += [(size, rows[size], n, correct) for _, n, correct in tr.correct_counts(test, models)]
    counts = spark.createDataFrame(found, "size int, train_rows bigint, n bigint, correct bigint")
    return counts.withColumn("accuracy", F.try_divide("correct", "n"))


def monthly_retraining(
    spark: SparkSession, root: str, epochs: int = 3, lr: float = 0.002, reg: float = 0.0001, out: str | None = None
) -> DataFrame:
    """Accuracy on each month's balanced instances before the model learns from them.

    Below ``out`` it writes the ``instances`` by month and the ``models`` after
    each month as '(feature,weight)' lines.  Called again with the same ``out``,
    it trains on from the last finished month; use a new folder for new input.
    """
    out = out or work_path(spark, "monthly")
    kept = ds.balance_classes(instances(spark, root)).select("file_name", "line_no", "label", "features", F.substring("batch", 1, 7).alias("month"))
    once(spark, f"{out}/instances", lambda path: kept.write.mode("overwrite").partitionBy("month").parquet(path))
    data = spark.read.schema(kept.schema).parquet(f"{out}/instances")
    model, results = spark.createDataFrame([], "feature int, weight double"), []
    for month in sorted(r.month for r in data.select("month").distinct().collect()):
        own, before = data.where(F.col("month") == month), model
        trained = once(spark, f"{out}/models/month={month}", lambda path: write_model(tr.train_gd(own, epochs, lr, reg, start=before), path))
        model = read_model(spark, trained)
        right = F.count_if(classify(F.col("score")) == F.col("label"))
        results.append((month, *score_with(own, tr.saved_model(before)).agg(F.count("*"), right).first(), model.count()))
    found = spark.createDataFrame(results, "month string, n bigint, correct bigint, features bigint")
    return found.select("month", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"), "features")


def grid(spark: SparkSession, root: str) -> list[tr.Config]:
    """The configurations of the ``sweep_grid`` table (a small, fixed parameter table)."""
    rows = table(spark, root, "sweep_grid").collect()
    return [
        tr.Config(
            cfg=int(r["config_id"]),
            optimizer=r["optimizer"],
            epochs=int(r["epochs"]),
            lr=float(r["lr"]),
            reg=float(r["reg"]),
            fraction=None if r["fraction"] is None else float(r["fraction"]),
            shards=None if r["shards"] is None else int(r["shards"]),
            seed=int(r["seed"]),
        )
        for r in rows
    ]


def sweep(spark: SparkSession, root: str, spread: int | None = None) -> DataFrame:
    """Held-out accuracy of every grid configuration on the same split.

    With ``spread``, per-row configurations take their rows in a seeded random
    order and on so many times their shards.  Configurations are trained and tested in groups, so any number of them
    needs the memory of one group's models; only their counts are kept.
    """
    configs = grid(spark, root)
    unknown = {c.optimizer for c in configs} - {"gd", "mbsgd", "sgd"}
    if unknown:
        raise ValueError(f"unknown optimizers: {sorted(unknown)}")
    data = split_instances(spark, root).select("file_name", "line_no", "label", "features", "split").persist()
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    counts = []
    for group in tr.groups([c for c in configs if c.optimizer != "sgd"]):
        counts += tr.correct_counts(test, tr.train_models(train, group)[0])
    by_order: dict[int | None, list[tr.Config]] = {}
    for c in (c for c in configs if c.optimizer == "sgd"):
        by_order.setdefault(c.seed if spread else None, []).append(replace(c, shards=(c.shards or 1) * (spread or 1)))
    for seed, own in by_order.items():
        for group in tr.groups(own):
            counts += tr.correct_counts(test, tr.train_shards(train, group, order_seed=seed)[0])
    data.unpersist()
    optimizers = {c.cfg: c.optimizer for c in configs}
    rows = [(cfg, optimizers[cfg], n, correct) for cfg, n, correct in counts]
    found = spark.createDataFrame(rows, "config_id bigint, optimizer string, n bigint, correct bigint")
    return found.withColumn("accuracy", F.try_divide("correct", "n"))


def sweep_parallel(spark: SparkSession, root: str, spread: int = 64) -> DataFrame:
    """:func:`sweep` with per-row training spread over many shards, so that the whole grid can use a cluster."""
    return sweep(spark, root, spread)


def best_configs(spark: SparkSession, root: str) -> DataFrame:
    """Best held-out accuracy per optimizer, ties by smaller config id."""
    results = sweep(spark, root)
    g = table(spark, root, "sweep_grid")
    w = Window.partitionBy("optimizer").orderBy(F.col("accuracy").desc_nulls_last(), F.col("config_id").asc())
    best = results.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.join(g.drop("optimizer"), on="config_id").select(
        "optimizer", "config_id", "epochs", "lr", "reg", "fraction", "shards", "accuracy"
    )
