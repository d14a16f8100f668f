"""Labelling and cleaning jobs over decoded posts and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions import text as tx
from moodspark.functions.keys import crawl_batch
from moodspark.functions.text import code_points
from moodspark.operators import labeling as lb
from moodspark.operators import tokens as tk
from moodspark.operators.posts import MIN_LENGTH, drop_incomplete, is_complete, is_language
from moodspark.plans.tables import lexicon, table
from moodspark.sources.posts import write_labelled

POSITION = ["id", "file_name", "line_no"]


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "tweets").where(F.col("text").isNotNull())


def label_tweets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Complete English posts labelled by marker polarity, cleaned, long enough.

    With ``out`` the labelled posts are also written as ``{text, label,
    emoji}`` JSON lines, one folder per batch, carrying id and file position.
    """
    labelled = lb.label_posts(table(spark, root, "tweets"), lexicon(spark, root))
    if out is not None:
        write_labelled(labelled, out)
    return labelled


def suggest_markers(spark: SparkSession, root: str) -> DataFrame:
    """Emoji and emoticons of complete English posts with their lean, to extend the lexicon."""
    posts = table(spark, root, "tweets").where(is_complete() & is_language("en") & (code_points(F.col("text")) >= MIN_LENGTH))
    return lb.suggest_markers(posts, lexicon(spark, root))


def label_balance_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Each author's positive and negative training posts, to find accounts that dominate or skew the labels.

    Shares are of the author's own posts and of all posts; posts without an author form one row.
    """
    labelled = lb.label_posts(table(spark, root, "tweets"), lexicon(spark, root), carry=("user_id",))
    authors = labelled.groupBy("user_id").agg(F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative"))
    posts = F.col("positive") + F.col("negative")
    return authors.withColumns({"positive_share": F.col("positive") / posts, "dataset_share": posts / authors.agg(F.sum(posts)).scalar()})


def lexicon_matches(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative markers contained in every post."""
    m = lb.match_lexicon(_texts(spark, root), lexicon(spark, root))
    return m.select(*POSITION, "pos_markers", "neg_markers")


def lexicon_coverage_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language code, the share of complete posts that hold any marker, to judge other language filters."""
    posts = drop_incomplete(table(spark, root, "tweets")).select("lang", "text")
    found = lb.match_lexicon(posts, lexicon(spark, root))
    matched = F.count_if((F.size("pos_markers") > 0) | (F.size("neg_markers") > 0))
    counts = found.groupBy("lang").agg(F.count("*").alias("posts"), matched.alias("matched"))
    return counts.withColumn("share", F.col("matched") / F.col("posts"))


LEXICON_COVERAGE_BY_LANGUAGE_SQL = """
SELECT lang, count(*) AS posts, count(*) FILTER (hit) AS matched, count(*) FILTER (hit) / count(*) AS share
FROM (SELECT lang, EXISTS (SELECT 1 FROM lexicon WHERE contains(t.text, marker)) AS hit
      FROM tweets t WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL AND created_at IS NOT NULL)
GROUP BY lang
"""


def strip_markers(spark: SparkSession, root: str) -> DataFrame:
    """Post text without its matched markers, once per polarity."""
    m = lb.strip_markers(_texts(spark, root), lexicon(spark, root))
    return m.select(*POSITION, "pos_stripped", "neg_stripped")


def weak_label(spark: SparkSession, root: str) -> DataFrame:
    """Posts matching exactly one polarity, labelled 1 or 0."""
    return lb.weak_label(_texts(spark, root), lexicon(spark, root)).select(*POSITION, "label")


def _text_job(spark: SparkSession, root: str, fn) -> DataFrame:
    return _texts(spark, root).select(*POSITION, fn(F.col("text")).alias("text_out"))


def strip_emoji(spark: SparkSession, root: str) -> DataFrame:
    """Post text without emoji, pictographs and keycaps."""
    return _text_job(spark, root, tx.strip_emoji)


def decode_entities(spark: SparkSession, root: str) -> DataFrame:
    """Post text with HTML character references decoded once."""
    return _text_job(spark, root, tx.decode_entities)


def scrub_entities(spark: SparkSession, root: str) -> DataFrame:
    """Post text without links, emails, handles, hashtags and phone numbers."""
    return _text_job(spark, root, tx.scrub_entities)


def strip_url_schemes(spark: SparkSession, root: str) -> DataFrame:
    """Post text without lower-case 'http://' and 'https://'."""
    return _text_job(spark, root, tx.strip_url_schemes)


STRIP_URL_SCHEMES_SQL = """
SELECT id, file_name, line_no, regexp_replace(text, 'https?://', '', 'g') AS text_out
FROM tweets WHERE text IS NOT NULL
"""


def squeeze_runs(spark: SparkSession, root: str) -> DataFrame:
    """Post text with runs of 4+ of one non-alphanumeric character cut to 3."""
    return _text_job(spark, root, tx.squeeze_runs)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning chain over every post, with the cleaned length."""
    cleaned = _text_job(spark, root, tx.clean_text)
    return cleaned.withColumn("length", tx.code_points(F.col("text_out")).cast("int"))


def _english(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "tweets").where(is_complete() & is_language("en"))


def marker_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per lexicon row: complete English posts matched, distinct ids, and conflicted posts."""
    lex_table = table(spark, root, "lexicon")
    lex = lb.Lexicon.from_table(lex_table)
    m = lb.match_lexicon(_english(spark, root), lex)
    conflicted = (F.size("pos_markers") > 0) & (F.size("neg_markers") > 0)
    entries = F.concat(
        F.transform(F.col("pos_markers"), lambda x: F.struct(F.lit("pos").alias("polarity"), x.alias("marker"))),
        F.transform(F.col("neg_markers"), lambda x: F.struct(F.lit("neg").alias("polarity"), x.alias("marker"))),
    )
    # A marker listed twice within a polarity is one lexicon row each time,
    # and each lexicon row counts a post once.
    hits = m.select("id", conflicted.alias("conflict"), F.explode(F.array_distinct(entries)).alias("e")).select(
        "id", "conflict", F.col("e.polarity").alias("polarity"), F.col("e.marker").alias("marker")
    )
    per_marker = hits.groupBy("polarity", "marker").agg(
        F.count("*").alias("posts"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if("conflict").alias("conflicted"),
    )
    rows = lex_table.select("polarity", "ord", "marker")
    return rows.join(per_marker, on=["polarity", "marker"], how="left").select(
        "polarity",
        "ord",
        "marker",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        F.coalesce("conflicted", F.lit(0)).cast("bigint").alias("conflicted"),
    )


def label_yield_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: English posts, too short, unmatched, conflicting, positive, negative."""
    m = lb.match_lexicon(_english(spark, root), lexicon(spark, root))
    long_enough = tx.code_points(F.col("text")) >= MIN_LENGTH
    has_pos = F.size("pos_markers") > 0
    has_neg = F.size("neg_markers") > 0
    return m.groupBy(crawl_batch(F.col("file_name")).alias("batch")).agg(
        F.count("*").alias("english"),
        F.count_if(~long_enough).alias("too_short"),
        F.count_if(long_enough & ~has_pos & ~has_neg).alias("neither"),
        F.count_if(long_enough & has_pos & has_neg).alias("both"),
        F.count_if(long_enough & has_pos & ~has_neg).alias("positive"),
        F.count_if(long_enough & has_neg & ~has_pos).alias("negative"),
    )


# -- tokens ------------------------------------------------------------------


def tweet_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every post: id, file position, token position and token."""
    return tk.token_table(_texts(spark, root))


def token_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Every token with its kind."""
    return tk.tag_tokens(tk.token_table(_texts(spark, root)))


def drop_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every post without English stopwords, 'rt' and 'via'."""
    return tk.drop_stopwords(tk.token_table(_texts(spark, root)))


def token_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and token kind: tokens and posts holding one."""
    posts = _texts(spark, root).withColumn("batch", crawl_batch(F.col("file_name")))
    tokens = tk.tag_tokens(tk.token_table(posts, carry=("id", "file_name", "line_no", "batch")))
    return tokens.groupBy("batch", "kind").agg(
        F.count("*").alias("tokens"),
        F.countDistinct("file_name", "line_no").alias("posts"),
    )
