"""Jobs over saved models and saved predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions.keys import utc_day, year_of
from moodspark.functions.features import featurize
from moodspark.functions.text import clean_text
from moodspark.operators import metrics as mt
from moodspark.operators import models as md
from moodspark.operators.calibration import calibrate
from moodspark.operators.posts import is_complete, is_language
from moodspark.operators.scoring import apply_model as apply_model_op
from moodspark.operators.scoring import classify as classify_col
from moodspark.operators.scoring import probability, score
from moodspark.plans.instances import PARSE_INSTANCE_LINES_SQL, parse_instances
from moodspark.plans.tables import table
from moodspark.sources.formats import parse_model_lines, parse_prediction_lines, write_predictions

DEFAULT_RUN = "gd-e3-lr0.05"
OTHER_RUN = "sgd-e2-lr0.01-s4"

# -- models ------------------------------------------------------------------


def models(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model as ``(run, feature, weight)``."""
    return parse_model_lines(table(spark, root, "model_lines"))


PARSE_MODEL_LINES_SQL = r"""
SELECT regexp_extract(file_name, '^[^/]*/([^/]*)/', 1) AS run,
       CAST(regexp_extract(line, '^\s*\(\s*(-?\d+)\s*,', 1) AS INTEGER) AS feature,
       CAST(regexp_extract(line, ',\s*([^)]*?)\s*\)\s*$', 1) AS DOUBLE) AS weight
FROM model_lines
"""


def run_model(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """One saved run's ``(feature, weight)``."""
    return models(spark, root).where(F.col("run") == run).select("feature", "weight")


def model_top_weights(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most positive and most negative features of every run."""
    return md.top_weights(models(spark, root), k)


def compare_models(spark: SparkSession, root: str, a: str = DEFAULT_RUN, b: str = OTHER_RUN) -> DataFrame:
    """Two runs side by side, feature by feature."""
    return md.compare_models(models(spark, root), a, b)


def merge_weights(spark: SparkSession, root: str, base: str = DEFAULT_RUN, delta: str = OTHER_RUN) -> DataFrame:
    """``base + delta`` by feature."""
    return md.merge_runs(models(spark, root), base, delta)


def average_models(spark: SparkSession, root: str) -> DataFrame:
    """Mean of all runs, feature by feature."""
    return md.average_models(models(spark, root))


# -- scoring -----------------------------------------------------------------


def score_instances(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Score of every instance line under a saved run."""
    s = score(parse_instances(spark, root), run_model(spark, root, run))
    return s.select("file_name", "line_no", "doc_id", "label", "score")


def apply_model(spark: SparkSession, root: str, run: str = DEFAULT_RUN, out: str | None = None) -> DataFrame:
    """Id, gold class, score and predicted class of every instance; with ``out`` written as prediction lines."""
    pred = apply_model_op(parse_instances(spark, root), run_model(spark, root, run))
    if out is not None:
        write_predictions(pred, out)
    return pred


def score_posts(tweets: DataFrame, model: DataFrame) -> DataFrame:
    """Complete English posts scored on the hashed 4-grams of their text, with a prediction.

    The text is cleaned as training text is (emoji, character references,
    links, handles, hashtags, phone numbers, link schemes); lexicon markers
    stay, since an unlabelled post has no polarity to strip.  Repeated
    identical rows are scored once each.
    """
    posts = tweets.where(is_complete() & is_language("en"))
    features = featurize(clean_text(F.col("text"))).alias("features")
    scored = score(posts.select("id", "file_name", "line_no", "created_at", features), model)
    return scored.withColumn("prediction", classify_col(F.col("score")))


def tweet_scores(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Complete English posts scored by a saved run."""
    scored = score_posts(table(spark, root, "tweets"), run_model(spark, root, run))
    return scored.select("id", "file_name", "line_no", "score", "prediction")


def daily_positive_share(spark: SparkSession, root: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Per creation day: scored posts, predicted positives and their share."""
    scored = score_posts(table(spark, root, "tweets"), run_model(spark, root, run))
    day = utc_day(F.col("created_at"))
    return (
        scored.where(day.isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count("*").alias("posts"), F.count_if(F.col("prediction") == 1).alias("positives"))
        .withColumn("share", F.col("positives") / F.col("posts"))
    )


# -- predictions ---------------------------------------------------------------


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every saved prediction line, parsed."""
    return parse_prediction_lines(table(spark, root, "prediction_lines"))


PARSE_PREDICTION_LINES_SQL = r"""
SELECT file_name, line_no, regexp_extract(file_name, '^[^/]*/([^/]*)/', 1) AS run,
       regexp_extract(line, '^\s*\((.*),([^,]*),([^,]*),([^,]*)\)\s*$', 1) AS doc_id,
       CASE WHEN regexp_extract(line, '^\s*\((.*),([^,]*),([^,]*),([^,]*)\)\s*$', 2) = 'pos' THEN 1 ELSE 0 END AS gold,
       CAST(regexp_extract(line, '^\s*\((.*),([^,]*),([^,]*),([^,]*)\)\s*$', 3) AS DOUBLE) AS score,
       CASE WHEN regexp_extract(line, '^\s*\((.*),([^,]*),([^,]*),([^,]*)\)\s*$', 4) = 'pos' THEN 1 ELSE 0 END AS predicted
FROM prediction_lines
"""


SCORE_INSTANCES_SQL = f"""
WITH i AS ({PARSE_INSTANCE_LINES_SQL}),
m AS (SELECT feature, weight FROM ({PARSE_MODEL_LINES_SQL}) WHERE run = '{DEFAULT_RUN}'),
o AS (SELECT file_name, line_no, unnest(features) AS feature FROM i),
s AS (SELECT o.file_name, o.line_no, sum(coalesce(m.weight, 0.0)) AS score
      FROM o LEFT JOIN m ON o.feature = m.feature GROUP BY o.file_name, o.line_no)
SELECT i.file_name, i.line_no, i.doc_id, i.label, coalesce(s.score, 0.0) AS score
FROM i LEFT JOIN s ON i.file_name = s.file_name AND i.line_no = s.line_no
"""

WITH_PROBABILITY_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL})
SELECT file_name, line_no, run, doc_id, score,
       CASE WHEN score >= 0 THEN 1 / (1 + exp(-score)) ELSE exp(score) / (1 + exp(score)) END AS probability
FROM p
"""

CLASSIFY_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL}),
c AS (SELECT *, CASE WHEN score > 0.0 THEN 1 ELSE 0 END AS prediction FROM p)
SELECT file_name, line_no, run, doc_id, score, prediction, prediction = predicted AS agrees FROM c
"""

MAJORITY_BASELINE_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL}),
s AS (SELECT run, count_if(gold = 1) AS positives, count_if(gold <> 1) AS negatives,
             count_if(gold = predicted) AS correct, count(*) AS n FROM p GROUP BY run)
SELECT run, positives, negatives, CASE WHEN positives >= negatives THEN 1 ELSE 0 END AS majority,
       greatest(positives, negatives) / n AS baseline, correct / n AS accuracy,
       correct / n - greatest(positives, negatives) / n AS lift
FROM s
"""

RANK_PREDICTIONS_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL})
SELECT run, rank, doc_id, score, gold FROM (
  SELECT run, CAST(row_number() OVER (PARTITION BY run ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
         doc_id, score, gold FROM p
) WHERE rank <= 100
"""


def with_probability(spark: SparkSession, root: str) -> DataFrame:
    """Saved scores turned into probabilities of the positive class."""
    p = predictions(spark, root)
    return p.select("file_name", "line_no", "run", "doc_id", "score", probability(F.col("score")).alias("probability"))


def classify(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Predicted classes recomputed with a strict threshold, and agreement with the stored ones."""
    p = predictions(spark, root)
    pred = classify_col(F.col("score"), threshold)
    return p.select(
        "file_name", "line_no", "run", "doc_id", "score", pred.alias("prediction"), (pred == F.col("predicted")).alias("agrees")
    )


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the stored predictions per run."""
    return mt.accuracy(predictions(spark, root))


ACCURACY_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL})
SELECT run, count(*) AS n, count(*) FILTER (WHERE gold = predicted) AS correct,
       (count(*) FILTER (WHERE gold = predicted))::DOUBLE / count(*) AS accuracy
FROM p GROUP BY run
"""


def accuracy_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per run and year of the document's batch."""
    p = predictions(spark, root).withColumn("year", year_of(F.col("doc_id")))
    return mt.accuracy(p, ["run", "year"])


ACCURACY_BY_YEAR_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL})
SELECT run, substr(doc_id, 1, 4) AS year, count(*) AS n,
       count(*) FILTER (WHERE gold = predicted) AS correct,
       (count(*) FILTER (WHERE gold = predicted))::DOUBLE / count(*) AS accuracy
FROM p GROUP BY 1, 2
"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """True and false positives and negatives per run."""
    return mt.confusion_counts(predictions(spark, root))


CONFUSION_COUNTS_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL})
SELECT run,
       count(*) FILTER (WHERE gold = 1 AND predicted = 1) AS tp,
       count(*) FILTER (WHERE gold = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE gold = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE gold = 1 AND predicted = 0) AS fn
FROM p GROUP BY run
"""


def paired_run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Saved runs compared document by document, to tell real differences in accuracy from chance."""
    return mt.compare_runs(predictions(spark, root))


PAIRED_RUN_COMPARISON_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL}),
f AS (SELECT run, doc_id, gold = predicted AS ok FROM p
      QUALIFY row_number() OVER (PARTITION BY run, doc_id ORDER BY file_name, line_no) = 1),
c AS (SELECT a.run AS run_a, b.run AS run_b, count(*) FILTER (a.ok AND b.ok) AS both_right,
             count(*) FILTER (a.ok AND NOT b.ok) AS only_a, count(*) FILTER (b.ok AND NOT a.ok) AS only_b,
             count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
      FROM f a JOIN f b ON a.doc_id = b.doc_id AND a.run < b.run GROUP BY 1, 2)
SELECT *, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) / sqrt(only_a + only_b) END AS z FROM c
"""


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each run's scores as observed probabilities, to compare optimizers and choose thresholds."""
    return calibrate(predictions(spark, root))


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Constant majority-class accuracy next to each run's accuracy."""
    return mt.majority_baseline(predictions(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per run."""
    return mt.roc_auc(predictions(spark, root))


ROC_AUC_SQL = f"""
WITH p AS ({PARSE_PREDICTION_LINES_SQL}),
pos AS (SELECT run, score FROM p WHERE gold = 1),
neg AS (SELECT run, score FROM p WHERE gold = 0),
pairs AS (
  SELECT pos.run, sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END) AS wins
  FROM pos JOIN neg ON pos.run = neg.run GROUP BY pos.run),
counts AS (SELECT run, count(*) FILTER (WHERE gold = 1) AS positives, count(*) FILTER (WHERE gold = 0) AS negatives
           FROM p GROUP BY run)
SELECT c.run, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pairs.wins / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN pairs ON c.run = pairs.run
"""


def roc_auc_approx(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC per run from scores binned at each run's quantiles."""
    return mt.roc_auc_binned(predictions(spark, root))


def rank_predictions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring predictions of every run."""
    return mt.rank_predictions(predictions(spark, root), k).select("run", "rank", "doc_id", "score", "gold")


def score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score quantiles per run."""
    return mt.score_quantiles(predictions(spark, root))
