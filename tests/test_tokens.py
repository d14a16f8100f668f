"""Tokens and their kinds; the posts are made up for the test."""

from pyspark.sql import functions as F

from moodspark.operators.metrics import roc_auc, roc_auc_binned
from moodspark.operators.tokens import tag_tokens, token_table

POST = "meet at 8pm or 8:30, 8/10 xpress 8days :) <3 don't @bob #tag http://a.b/c x@y.com 1,000.5 ... XD!!! (252) 555-8630"
KINDS = {
    "8pm": "word", "8:30": "word", "8/10": "word", "xpress": "word", "8days": "word", "1,000.5": "word", ":)": "emoticon",
    "<3": "emoticon", "XD": "emoticon", "don't": "stopword", "@bob": "user", "#tag": "hashtag", "http://a.b/c": "url",
    "x@y.com": "url", "...": "punctuation", "!!!": "punctuation", "(252) 555-8630": "phone",
}


def test_tokens_stay_whole_and_get_their_kind(spark):
    rows = tag_tokens(token_table(spark.createDataFrame([(POST,)], "text string"), carry=())).collect()
    found = {r.token: r.kind for r in rows}
    assert {t: found.get(t) for t in KINDS} == KINDS
    assert [r.pos for r in rows] == list(range(len(rows)))


def test_binned_auc_follows_scores_that_lie_close_together(spark):
    rows = spark.range(4000).select(
        F.lit("run").alias("run"), (F.col("id") % 2).cast("int").alias("gold"), (5 + (F.randn(3) + F.col("id") % 2) * 0.001).alias("score")
    )
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    assert abs(roc_auc(rows).first().auc - roc_auc_binned(rows).first().auc) < 0.005
