"""Streaming jobs give the batch result, and a restart neither loses nor repeats rows."""

import pytest

from moodspark.plans import crawl, evaluation, labelling
from moodspark.streaming import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_stream_equals_batch_and_survives_restart(spark, sf, scratch):
    path = f"{scratch}/ingest"
    first = jobs.ingest_crawl_stream(spark, sf, path=path)
    again = jobs.ingest_crawl_stream(spark, sf, path=path)
    batch = crawl.ingest_crawl(spark, sf)
    assert multiset(first) == multiset(batch)
    assert multiset(again) == multiset(batch)


def test_accuracy_stream_equals_batch(spark, sf, scratch):
    path = f"{scratch}/acc"
    got = jobs.accuracy_stream(spark, sf, path=path)
    assert multiset(got) == multiset(evaluation.accuracy(spark, sf).select("run", "n", "correct", "accuracy"))


def test_score_stream_equals_batch(spark, sf, scratch):
    got = jobs.score_tweets_stream(spark, sf, path=f"{scratch}/score")
    assert multiset(got) == multiset(evaluation.tweet_scores(spark, sf))


def test_a_batch_of_labelled_posts_gets_one_file(spark, scratch):
    posts = [  # made up for the test: three batches, spread over eight files
        (i, "Thu Jan 01 00:00:00 +0000 2015", "0", "en", f"what a lovely morning number {i} :)", 1, "a", "web", None, f"feed-n{i % 8:03d}.2015-01-01-0{i % 3}.gz", i, None)
        for i in range(48)
    ]
    spark.createDataFrame(posts, jobs.TWEET_SCHEMA).repartition(8).write.parquet(f"{scratch}/in/tweets.parquet")
    spark.createDataFrame([(":)", "pos", 1), (":(", "neg", 1)], "marker string, polarity string, ord int").write.parquet(f"{scratch}/in/lexicon.parquet")
    found = jobs.label_tweets_stream(spark, f"{scratch}/in", path=f"{scratch}/out")
    assert multiset(found) == multiset(labelling.label_tweets(spark, f"{scratch}/in").select(*found.columns)) and found.count() == 48
    assert len(found.inputFiles()) == 3
