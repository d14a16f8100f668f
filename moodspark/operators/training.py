"""Sparse binary logistic regression without intercept, trained on Spark.

Model: ``score_i = sum_f c_if * w_f`` and ``p_i = 1 / (1 + exp(-score_i))``.

Batch step (full batch and mini-batch): with ``p`` from the weights at the
start of the step, every feature ``f`` that occurs in the step's rows gets
``w_f += lr * (sum_i c_if (y_i - p_i) / sum_i c_if - 2 reg w_f)``; other
features keep their weight.  The gradient is averaged per feature, which
keeps rare features from being drowned by frequent ones.

Layout.  Feature ids are hashed into a fixed range, so a model has a bounded
size whatever the corpus (12 MB for a million features).  It lives in a folder
below the shared checkpoint folder, where the tasks of a step read it; rows
stay whole where they were read.  Tasks turn each batch of rows into sums per
feature, and the tasks that merge these write the next model.  A step
therefore shuffles at most one row per feature and task, neither shuffles nor
sorts the corpus, and sends nothing through the driver, however many steps a
run has.

A stopped run resumes from its last model.

Per-row steps (SGD) are sequential by definition.  Rows are dealt to shards,
every shard takes its rows in order, and the shards' changes are averaged per
feature (iterative parameter mixing).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions.features import DEFAULT_DIM
from moodspark.functions.random import row_hash
from moodspark.operators import passes
from moodspark.operators.datasets import number_rows
from moodspark.operators.passes import Model, SavedModels
from moodspark.session import exists, file_system, work_path

ROW_KEYS = ("file_name", "line_no")
SAMPLE_TAG = 0x5354
MODELS_SCHEMA = "cfg bigint, feature int, weight double"
# Configurations whose models a task holds together; further ones take further passes.
MODELS_PER_PASS = 6
# Features where the ranges end that small steps update in parallel.
RANGE_EDGES = [DEFAULT_DIM * part // 4 for part in (1, 2, 3)]
ALL_ROWS = -1
# A task reads a sample file as a whole (about 50 MB).
ROWS_PER_FILE = 100_000

# Tasks get the passes by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(passes)


@dataclass
class Config:
    """One training configuration."""

    cfg: int = 0
    optimizer: str = "gd"
    epochs: int = 10
    lr: float = 0.002
    reg: float = 0.0
    fraction: float | None = None
    shards: int | None = None
    seed: int = 17

    @property
    def share(self) -> float:
        """The share of all rows that a step learns from."""
        if self.optimizer != "mbsgd":
            return 1.0
        share = float(self.fraction if self.fraction is not None else 0.01)
        if not 0 < share <= 1:
            raise ValueError("fraction must lie in (0, 1]")
        return share

    @property
    def steps(self) -> int:
        """Steps of the whole run: epochs divided by the share of rows per step, truncated."""
        return int(self.epochs / self.share)


# -- models and their storage ----------------------------------------------------


def _saved(spark: SparkSession, path: str, configs: list[Config]) -> SavedModels:
    """The models in the folder ``path``, for tasks."""
    fs, target = file_system(spark, path)
    return SavedModels(fs.makeQualified(target).toString(), [c.cfg for c in configs])


def _table(spark: SparkSession, path: str) -> DataFrame:
    """The models in the folder ``path`` as ``(cfg, feature, weight)`` rows."""
    return spark.read.schema(MODELS_SCHEMA).parquet(path)


def _write_start(spark: SparkSession, start: DataFrame | None, configs: list[Config], path: str) -> None:
    """Write the models before the first step: ``start`` for every configuration, or no weights."""
    if start is None:
        rows = spark.createDataFrame([], MODELS_SCHEMA)
    else:
        known = start.dropna(subset=["feature"]).groupBy("feature").agg(F.first("weight").alias("weight"))
        each = F.explode(F.array(*[F.lit(c.cfg).cast("bigint") for c in configs]))
        rows = known.select(each.alias("cfg"), F.col("feature").cast("int"), F.col("weight").cast("double"))
    rows.write.mode("overwrite").parquet(path)


def saved_model(model: DataFrame) -> SavedModels:
    """A ``(feature, weight)`` table as model 0, saved where tasks can read it."""
    spark, path = model.sparkSession, work_path(model.sparkSession, "model")
    _write_start(spark, model, [Config()], path)
    return _saved(spark, path, [Config()])


def _write_moved(before: DataFrame, sums: DataFrame, rates: dict[int, tuple[float, float]], path: str) -> None:
    """Write the models after ``w += lr * (residual / n - 2 reg w)`` on the features in ``sums``; other weights stay.

    ``sums`` has parts ``(cfg, feature, residual, n)`` to be added up;
    ``rates`` has ``(lr, reg)`` by configuration.
    """
    known = before.select("*", F.lit(None).cast("double").alias("residual"), F.lit(None).cast("bigint").alias("n"))
    parts = sums.select("cfg", "feature", F.lit(None).cast("double").alias("weight"), "residual", "n")
    total = known.unionByName(parts).groupBy("cfg", "feature").agg(*[F.sum(c).alias(c) for c in ("weight", "residual", "n")])
    lr, reg = (F.create_map(*[F.lit(x) for cfg, pair in rates.items() for x in (cfg, float(pair[i]))])[F.col("cfg").cast("int")] for i in (0, 1))
    weight = F.coalesce("weight", F.lit(0.0))
    change = lr * (F.col("residual") / F.col("n") - 2.0 * reg * weight)
    moved = total.select("cfg", "feature", F.when(F.col("n").isNull(), weight).otherwise(weight + change).alias("weight"))
    moved.write.mode("overwrite").parquet(path)


def _last_step(spark: SparkSession, path: str, total: int) -> int:
    """The highest completed step saved under ``path`` (0 when none)."""
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    steps = [int(n[5:]) for n in names if n.startswith("step=") and n[5:].isdigit()]
    return max((s for s in steps if s <= total and exists(spark, f"{path}/step={s}/_SUCCESS")), default=0)


@contextmanager
def _at_tasks(spark: SparkSession, models: dict[int, Model] | SavedModels):
    """Models as the passes take them while the block runs; those held on the driver are broadcast."""
    if isinstance(models, SavedModels):
        yield models
        return
    sent = spark.sparkContext.broadcast(models)
    try:
        yield sent
    finally:
        sent.destroy()


def merge_weights(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` to ``base`` by feature; a missing side counts 0."""
    both = base.select("feature", "weight").unionByName(delta.select("feature", "weight"))
    return both.groupBy("feature").agg(F.sum("weight").alias("weight"))


# -- batch training --------------------------------------------------------------


def training_rows(instances: DataFrame) -> DataFrame:
    """Instances as the passes read them, all in the sample of all rows."""
    return instances.select(F.lit(ALL_ROWS).alias("draw"), F.col("label").cast("double").alias("y"), "features")


def _sample_step(
    spark: SparkSession, sample: str, models: SavedModels, draws: dict[int, list[int]], rates: dict[int, tuple[float, float]], path: str
) -> None:
    """Write the models after a step on one written sample.

    A run has thousands of small steps, so this reads the sample's files in a
    plain job, which starts several times faster than a query is planned.
    """
    fs, target = file_system(spark, path)
    files = spark.sparkContext.binaryFiles(f"{sample}/*.parquet")
    sums = files.mapPartitions(passes.file_pass(models, draws, RANGE_EDGES))
    ranges = sums.partitionBy(len(RANGE_EDGES) + 1, lambda number: number)
    write = passes.moving_pass(models, rates, RANGE_EDGES, fs.makeQualified(target).toString())
    ranges.mapPartitionsWithIndex(write).count()
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS"), True).close()


def _feature_sums(rows: DataFrame, models, draws: dict[int, list[int]]) -> DataFrame:
    """``(cfg, feature, residual, n)``: sums of ``c (y - p)`` and of ``c`` over parts of ``rows``."""
    return rows.mapInArrow(passes.gradient_pass(models, draws), passes.GRADIENT_SCHEMA)


def gradient_table(instances: DataFrame, model: DataFrame) -> DataFrame:
    """Per feature: ``residual = sum c (y - p)``, ``n = sum c`` and ``gradient = residual / n``."""
    parts = _feature_sums(training_rows(instances), saved_model(model), {ALL_ROWS: [0]})
    sums = parts.groupBy("feature").agg(F.sum("residual").alias("residual"), F.sum("n").alias("n"))
    return sums.select("feature", "residual", "n", (F.col("residual") / F.col("n")).alias("gradient"))


def write_samples(instances: DataFrame, draws: dict[tuple[int, float], int], steps: dict[int, int], path: str) -> None:
    """Write the rows of every step's sample to its own folder ``step=<s>``, from one pass over all rows.

    ``draws`` numbers the pairs of seed and fraction; ``steps`` has the steps
    of each number.  A row's samples depend on the seed and its keys alone.
    Rebalancing sizes the files by the data: small steps share a task, a large
    one is split.
    """
    keys = [row_hash(seed, SAMPLE_TAG, *map(F.col, ROW_KEYS)).alias(f"key_{n}") for (seed, _), n in draws.items()]
    keyed = instances.select(F.col("label").cast("double").alias("y"), "features", *keys)
    plans = {n: (fraction, steps[n]) for (_, fraction), n in draws.items()}
    sampled = keyed.mapInArrow(passes.sample_pass(plans), "draw int, y double, features array<int>, step int")
    files = sampled.hint("rebalance", "step").write.partitionBy("step").option("maxRecordsPerFile", ROWS_PER_FILE)
    files.mode("overwrite").parquet(path)


def train_models(
    instances: DataFrame,
    configs: list[Config],
    start: DataFrame | None = None,
    path: str | None = None,
    on_epoch: Callable[[int, SavedModels], None] | None = None,
) -> tuple[SavedModels, DataFrame]:
    """Train up to ``MODELS_PER_PASS`` batch configurations (``gd`` or ``mbsgd``) together.

    Step ``s`` updates every configuration with more than ``s`` steps, in one
    Spark job.  Configurations with the same rows in a step share them, and
    sampling ones read only their step's folder of :func:`write_samples`.
    Returns the models, and the same as a ``(cfg, feature, weight)`` table.
    ``on_epoch(step, models)`` is called after each epoch.
    """
    spark = instances.sparkSession
    path = path or work_path(spark, "train")
    total = max(c.steps for c in configs)
    epoch = max(round(1 / c.share) for c in configs)
    sampling = [c for c in configs if c.share < 1]
    draws = {key: n for n, key in enumerate(sorted({(c.seed, c.share) for c in sampling}))}
    draw_of = {c.cfg: draws.get((c.seed, c.share), ALL_ROWS) if c.share < 1 else ALL_ROWS for c in configs}
    step = _last_step(spark, path, total)
    current, passing = f"{path}/step={step}", None
    if not step:
        _write_start(spark, start, configs, current)
    rows = training_rows(instances).persist(StorageLevel.MEMORY_AND_DISK)
    samples = f"{path}/samples"
    try:
        if sampling and step < total and not exists(spark, f"{samples}/_SUCCESS"):
            steps = {n: max(c.steps for c in sampling if draw_of[c.cfg] == n) for n in draws.values()}
            write_samples(instances, draws, steps, samples)
        while step < total:
            active = [c for c in configs if c.steps > step]
            learners: dict[int, list[int]] = {}
            for c in active:
                learners.setdefault(draw_of[c.cfg], []).append(c.cfg)
            rates = {c.cfg: (c.lr, c.reg) for c in active}
            sample = f"{samples}/step={step}"
            sampled = bool(set(learners) - {ALL_ROWS}) and exists(spark, sample)
            models, step = _saved(spark, current, configs), step + 1
            after = f"{path}/step={step}"
            if ALL_ROWS in learners:
                taken = rows.unionByName(spark.read.schema(rows.schema).parquet(sample)) if sampled else rows
                _write_moved(_table(spark, current), _feature_sums(taken, models, learners), rates, after)
            elif sampled:
                _sample_step(spark, sample, models, learners, rates, after)
            if ALL_ROWS in learners or sampled:
                if passing is not None:  # a model of this run inside an epoch, now replaced
                    fs, target = file_system(spark, passing)
                    fs.delete(target, True)
                current, passing = after, after if step % epoch and step < total else None
            if on_epoch is not None and (step % epoch == 0 or step == total):
                on_epoch(step, _saved(spark, current, configs))
    finally:
        rows.unpersist()
    return _saved(spark, current, configs), _table(spark, current)


def train_groups(
    rows: DataFrame, learners: dict[int, list[int]], epochs: int, lr: float, reg: float, path: str | None = None
) -> tuple[SavedModels, DataFrame]:
    """Full-batch models that each learn from their own groups of rows, trained in shared passes.

    ``rows`` has the group of each row in ``draw``, and ``y`` and ``features``;
    ``learners`` lists the models that learn from each group.  An epoch is one
    pass over the rows for every ``MODELS_PER_PASS`` models.  A rerun with the
    same ``path`` resumes after the last completed epoch.  Returns what
    :func:`train_models` returns.
    """
    spark = rows.sparkSession
    path = path or work_path(spark, "train-groups")
    configs = [Config(cfg=cfg) for cfg in sorted({cfg for own in learners.values() for cfg in own})]
    if not configs:
        return SavedModels(path, []), spark.createDataFrame([], MODELS_SCHEMA)
    step = _last_step(spark, path, epochs)
    if not step:
        _write_start(spark, None, configs, f"{path}/step=0")
    held = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for epoch in range(step, epochs):
            before, sums = f"{path}/step={epoch}", []
            for group in groups(configs):
                own = _saved(spark, before, group)
                sums.append(_feature_sums(held, own, {draw: [c for c in cfgs if c in own] for draw, cfgs in learners.items()}))
            _write_moved(_table(spark, before), _union(sums), {c.cfg: (lr, reg) for c in configs}, f"{path}/step={epoch + 1}")
    finally:
        held.unpersist()
    last = f"{path}/step={max(step, epochs)}"
    return _saved(spark, last, configs), _table(spark, last)


def train_many(instances: DataFrame, configs: list[Config]) -> DataFrame:
    """``(cfg, feature, weight)`` of any number of batch configurations, those with like step counts together."""
    return _union([train_models(instances, group)[1] for group in groups(configs)])


def groups(configs: list[Config]) -> list[list[Config]]:
    """Configurations in groups of at most ``MODELS_PER_PASS``, longest runs first."""
    ordered = sorted(configs, key=lambda c: (-c.steps, c.cfg))
    return [ordered[i : i + MODELS_PER_PASS] for i in range(0, len(ordered), MODELS_PER_PASS)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def train_gd(
    instances: DataFrame,
    epochs: int = 10,
    lr: float = 0.002,
    reg: float = 0.0,
    start: DataFrame | None = None,
    path: str | None = None,
    on_epoch: Callable[[int, SavedModels], None] | None = None,
) -> DataFrame:
    """Full-batch training: one step over all rows per epoch, from zero or from the model ``start``.

    A rerun with the same ``path`` resumes from the last completed epoch and
    gives the same result.
    """
    config = Config(epochs=epochs, lr=lr, reg=reg)
    return train_models(instances, [config], start, path, on_epoch)[1].drop("cfg")


def train_minibatch(
    instances: DataFrame,
    epochs: int = 10,
    lr: float = 0.002,
    reg: float = 0.0,
    fraction: float = 0.01,
    seed: int = 17,
    start: DataFrame | None = None,
    path: str | None = None,
) -> DataFrame:
    """Mini-batch training: ``int(epochs / fraction)`` steps on Bernoulli samples.

    Step ``s`` keeps each row with probability ``fraction``, seeded by
    ``(seed, s)``; an empty sample changes nothing.  With ``fraction=1`` this
    is :func:`train_gd`.
    """
    config = Config(optimizer="mbsgd", epochs=epochs, lr=lr, reg=reg, fraction=fraction, seed=seed)
    return train_models(instances, [config], start, path)[1].drop("cfg")


def correct_counts(instances: DataFrame, models: dict[int, Model] | SavedModels) -> list[tuple[int, int, int]]:
    """``(cfg, rows, rows classified as labelled)`` for every model, from one pass over the rows."""
    with _at_tasks(instances.sparkSession, models) as sent:
        counts = training_rows(instances).mapInArrow(passes.correct_pass(sent), passes.CORRECT_SCHEMA)
        found = {r.cfg: (r.n, r.correct) for r in counts.groupBy("cfg").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct")).collect()}
    return [(cfg, *found.get(cfg, (0, 0))) for cfg in models]


def correct_by_group(rows: DataFrame, models: SavedModels) -> list[tuple[int, int, int, int]]:
    """``(cfg, draw, rows, rows classified as labelled)`` for every model and group of ``rows``."""
    found = []
    for group in groups([Config(cfg=cfg) for cfg in models]):
        own = models.only([c.cfg for c in group])
        counts = rows.mapInArrow(passes.correct_pass(own), passes.CORRECT_SCHEMA).groupBy("cfg", "draw")
        found += [tuple(r) for r in counts.agg(F.sum("n"), F.sum("correct")).collect()]
    return found


# -- per-row training ------------------------------------------------------------


def dealt_rows(instances: DataFrame, seed: int | None = None) -> DataFrame:
    """Rows with their place ``k`` in the training order and a number ``deal`` that picks their shard.

    Without a seed, ``k`` is 1, 2, ... in (file_name, line_no) order and shards
    are dealt in turn.  With one, both come from the MD5 of seed, file and line,
    so the order is random but the same on any cluster, and needs no numbering.
    """
    if seed is None:
        numbered = number_rows(instances.select(*ROW_KEYS, "label", "features"), [], list(ROW_KEYS), out="k")
        numbered = numbered.withColumn("deal", F.col("k") - 1)
    else:
        code = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in ROW_KEYS]).cast("binary"))
        numbered = instances.withColumn("k", code).withColumn("deal", F.conv(F.substring("k", 1, 8), 16, 10).cast("bigint"))
    return numbered.select("k", "deal", F.col("label").cast("double").alias("y"), "features")


def train_shards(
    instances: DataFrame,
    configs: list[Config],
    restart: bool = False,
    path: str | None = None,
    order_seed: int | None = None,
) -> tuple[SavedModels, DataFrame]:
    """Per-row training of several configurations, each on its own shards.

    Each epoch, every shard starts from the current model and updates after
    every row; then each touched feature moves by the mean change over the
    shards that touched it.  With ``restart`` every epoch starts from zero and
    the epoch models are summed.  Rows are laid out by shard once; epochs only
    shuffle the changes.  Returns what :func:`train_models` returns.
    """
    spark = instances.sparkSession
    path = path or work_path(spark, "shards")
    sizes = F.array(*[F.struct(F.lit(c.cfg).cast("bigint").alias("cfg"), F.lit(int(c.shards or 1)).alias("shards")) for c in configs])
    laid = (
        dealt_rows(instances, order_seed)
        .withColumn("c", F.explode(sizes))
        .select("c.cfg", F.pmod("deal", "c.shards").alias("shard"), "k", "y", "features")
        .repartition(sum(int(c.shards or 1) for c in configs), "cfg", "shard")
        .sortWithinPartitions("cfg", "shard", "k")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    current = f"{path}/epoch=0"
    _write_start(spark, None, configs, current)
    try:
        for epoch in range(1 if restart else max(c.epochs for c in configs)):
            rates = {c.cfg: (c.lr, c.reg) for c in configs if c.epochs > epoch}
            learning = laid.where(F.col("cfg").isin(list(rates)))
            changes = learning.mapInArrow(passes.shard_pass(_saved(spark, current, configs), rates), passes.CHANGE_SCHEMA)
            sums = changes.select("cfg", "feature", F.col("delta").alias("residual"), F.lit(1).cast("bigint").alias("n"))
            after = f"{path}/epoch={epoch + 1}"
            # The mean change is added as it is; a restarted run adds it once for every epoch.
            _write_moved(_table(spark, current), sums, {c.cfg: (c.epochs if restart else 1.0, 0.0) for c in configs}, after)
            current = after
    finally:
        laid.unpersist()
    return _saved(spark, current, configs), _table(spark, current)


def train_sgd(
    instances: DataFrame,
    epochs: int = 10,
    lr: float = 0.002,
    reg: float = 0.0,
    shards: int = 1,
    restart: bool = False,
    path: str | None = None,
    order_seed: int | None = None,
) -> DataFrame:
    """Per-row training on ``shards`` parallel shards whose changes are averaged, in file order or a seeded one."""
    config = Config(optimizer="sgd", epochs=epochs, lr=lr, reg=reg, shards=shards)
    return train_shards(instances, [config], restart, path, order_seed)[1].drop("cfg")
