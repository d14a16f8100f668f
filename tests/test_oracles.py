"""Queries compared with DuckDB SQL that states their result, at sf0.01."""

import datetime
import math

import duckdb
import pytest

from moodspark.plans import crawl, evaluation, instances, labelling

TABLES = ["crawl_lines", "tweets", "model_lines", "prediction_lines", "instance_lines", "tagged_lines", "lexicon"]

CASES = [
    (crawl.batch_line_counts, crawl.BATCH_LINE_COUNTS_SQL),
    (crawl.drop_incomplete_posts, crawl.DROP_INCOMPLETE_POSTS_SQL),
    (crawl.english, crawl.ENGLISH_POSTS_SQL),
    (crawl.ingest_funnel_by_batch, crawl.INGEST_FUNNEL_BY_BATCH_SQL),
    (crawl.posts_by_language, crawl.POSTS_BY_LANGUAGE_SQL),
    (crawl.min_length_posts, crawl.FILTER_MIN_LENGTH_SQL),
    (labelling.strip_url_schemes, labelling.STRIP_URL_SCHEMES_SQL),
    (labelling.lexicon_coverage_by_language, labelling.LEXICON_COVERAGE_BY_LANGUAGE_SQL),
    (instances.parse_instances, instances.PARSE_INSTANCE_LINES_SQL),
    (instances.feature_frequency, instances.FEATURE_FREQUENCY_SQL),
    (instances.top_features, instances.TOP_FEATURES_SQL),
    (instances.class_counts, instances.CLASS_COUNTS_SQL),
    (instances.balance_classes, instances.BALANCE_CLASSES_SQL),
    (instances.split_train_test, instances.SPLIT_TRAIN_TEST_SQL),
    (instances.balance_and_split, instances.BALANCE_AND_SPLIT_SQL),
    (evaluation.models, evaluation.PARSE_MODEL_LINES_SQL),
    (evaluation.score_instances, evaluation.SCORE_INSTANCES_SQL),
    (evaluation.with_probability, evaluation.WITH_PROBABILITY_SQL),
    (evaluation.classify, evaluation.CLASSIFY_SQL),
    (evaluation.majority_baseline, evaluation.MAJORITY_BASELINE_SQL),
    (evaluation.rank_predictions, evaluation.RANK_PREDICTIONS_SQL),
    (evaluation.predictions, evaluation.PARSE_PREDICTION_LINES_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.accuracy_by_year, evaluation.ACCURACY_BY_YEAR_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.paired_run_comparison, evaluation.PAIRED_RUN_COMPARISON_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf, duck, query, sql):
    df = query(spark, sf)
    got = rows(tuple(r) for r in df.collect())
    expected = rows(duck.sql(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
