"""Evaluation metrics over predictions ``(run, doc_id, gold, score, predicted)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000
#: Bins of the approximate area under the curve.
AUC_BINS = 256


def accuracy(pred: DataFrame, by: list[str] | None = None, gold: str = "gold", predicted: str = "predicted") -> DataFrame:
    """``n``, ``correct`` and ``accuracy = correct / n`` per ``by`` (null when n = 0)."""
    by = by if by is not None else ["run"]
    return (
        pred.groupBy(*by)
        .agg(F.count("*").alias("n"), F.count_if(F.col(gold) == F.col(predicted)).alias("correct"))
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))
    )


def confusion_counts(pred: DataFrame, by: list[str] | None = None, gold: str = "gold", predicted: str = "predicted") -> DataFrame:
    """True and false positives and negatives per ``by``."""
    by = by if by is not None else ["run"]
    g, p = F.col(gold), F.col(predicted)
    return pred.groupBy(*by).agg(
        F.count_if((g == 1) & (p == 1)).alias("tp"),
        F.count_if((g == 0) & (p == 1)).alias("fp"),
        F.count_if((g == 0) & (p == 0)).alias("tn"),
        F.count_if((g == 1) & (p == 0)).alias("fn"),
    )


def majority_baseline(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy of always guessing the larger gold class, next to the real accuracy."""
    by = by if by is not None else ["run"]
    stats = pred.groupBy(*by).agg(
        F.count_if(F.col("gold") == 1).alias("positives"),
        F.count_if(F.col("gold") != 1).alias("negatives"),
        F.count_if(F.col("gold") == F.col("predicted")).alias("_correct"),
        F.count("*").alias("_n"),
    )
    return stats.select(
        *by,
        "positives",
        "negatives",
        F.when(F.col("positives") >= F.col("negatives"), 1).otherwise(0).alias("majority"),
        F.try_divide(F.greatest("positives", "negatives").cast("double"), F.col("_n")).alias("baseline"),
        F.try_divide(F.col("_correct").cast("double"), F.col("_n")).alias("accuracy"),
    ).withColumn("lift", F.col("accuracy") - F.col("baseline"))


def _auc_from_groups(groups: DataFrame, by: list[str], key: str, chunk: Column) -> DataFrame:
    """AUC from per-(by, key) class counts, keys ordered as the scores are.

    Each positive counts the negatives with a lower key plus half the
    negatives with the same key.  ``chunk`` cuts a run's keys into
    consecutive ranges.  Pairs inside a chunk are counted there; all other
    pairs follow from the chunks' class counts, of which a run has few.
    """

    def lower(part: list[str], order: str) -> Column:
        w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(w), F.lit(0.0))

    placed = groups.withColumn("_chunk", chunk)
    inside = placed.withColumn("_wins", F.col("pos") * (lower([*by, "_chunk"], key) + F.col("neg") * 0.5))
    chunks = inside.groupBy(*by, "_chunk").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "_wins")])
    wins = F.sum(F.col("_wins") + F.col("pos") * F.col("_lower"))
    return (
        chunks.withColumn("_lower", lower(by, "_chunk"))
        .groupBy(*by)
        .agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), wins.alias("_wins"))
        .select(
            *by,
            F.col("positives").cast("bigint").alias("positives"),
            F.col("negatives").cast("bigint").alias("negatives"),
            F.when(
                (F.col("positives") > 0) & (F.col("negatives") > 0),
                F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
            ).alias("auc"),
        )
    )


def _class_groups(pred: DataFrame, by: list[str], key: Column) -> DataFrame:
    return pred.groupBy(*by, key.alias("_key")).agg(
        F.count_if(F.col("gold") == 1).cast("double").alias("pos"),
        F.count_if(F.col("gold") != 1).cast("double").alias("neg"),
    )


def roc_auc(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per ``by``; ties count one half, 0.0 and -0.0 tie.

    Rows are first reduced to one row per distinct score with its class
    counts.  These are partitioned by ranges that Spark draws from a sample of
    them, so however close together a run's scores lie, no task gets more than
    its share.
    """
    by = by if by is not None else ["run"]
    groups = _class_groups(pred, by, F.col("score") + F.lit(0.0))  # folds -0.0 into 0.0
    return _auc_from_groups(groups.repartitionByRange(*by, "_key"), by, "_key", F.spark_partition_id())


def roc_auc_binned(pred: DataFrame, by: list[str] | None = None, bins: int = AUC_BINS) -> DataFrame:
    """Approximate ROC AUC from scores binned at each run's own quantiles.

    Every bin holds about the same share of a run, wherever its scores lie, so
    taking pairs inside a bin as ties changes the area by at most about
    1 / (2 * bins).  A run has at most ``bins`` edges.
    """
    by = by if by is not None else ["run"]
    shares = [k / bins for k in range(1, bins)]
    edges = pred.groupBy(*by).agg(F.percentile_approx("score", shares, 10 * bins).alias("_edges"))
    own = edges.select(*[F.col(c).alias(f"_{c}") for c in by], F.array_distinct("_edges").alias("_edges"))
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    below = F.size(F.filter("_edges", lambda e: e < F.col("score"))).cast("double")
    return _auc_from_groups(_class_groups(pred.join(own, same), by, below), by, "_key", F.lit(0))


def score_quantiles(pred: DataFrame, by: list[str] | None = None, qs: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Approximate score quantiles per ``by`` (a mergeable sketch), with the exact ``n``."""
    by = by if by is not None else ["run"]
    agg = pred.groupBy(*by).agg(
        F.percentile_approx("score", list(qs), QUANTILE_ACCURACY).alias("_values"), F.count("*").alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return agg.select(*by, F.inline(pairs), "n")


def rank_predictions(pred: DataFrame, k: int | None = 100, by: list[str] | None = None) -> DataFrame:
    """Per run, rows by score descending (ties by doc_id) with rank 1..k.

    The rank filter over a window lets Spark keep only the top ``k`` of each
    run within every partition before the exchange.
    """
    by = by if by is not None else ["run"]
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = pred.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def compare_runs(pred: DataFrame) -> DataFrame:
    """How often two runs are right or wrong on the same documents, for every pair of runs.

    Each document gets one list of its runs and whether they are right, and
    equal lists are counted before pairs are made of them, so runs are never
    joined.  Of a run's lines for one document only the first counts.  ``z`` is
    the sign test's normal score for a difference between the two runs.
    """
    line = F.struct("file_name", "line_no", (F.col("gold") == F.col("predicted")).alias("right"))
    first = pred.groupBy("run", "doc_id").agg(F.min(line).alias("line"))
    runs = F.array_sort(F.collect_list(F.struct("run", "line.right"))).alias("runs")
    alike = first.groupBy("doc_id").agg(runs).groupBy("runs").agg(F.count("*").alias("docs"))
    one = alike.select("docs", "runs", F.posexplode("runs").alias("at", "a"))
    pairs = one.select("docs", "a", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("b"))

    def docs(a: bool, b: bool) -> Column:
        return F.sum(F.when((F.col("a.right") == a) & (F.col("b.right") == b), F.col("docs")).otherwise(0))

    counts = pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        docs(True, True).alias("both_right"), docs(True, False).alias("only_a"), docs(False, True).alias("only_b"), docs(False, False).alias("both_wrong")
    )
    apart = F.col("only_a") + F.col("only_b")
    return counts.withColumn("z", F.when(apart > 0, (F.col("only_a") - F.col("only_b")) / F.sqrt(apart)))
