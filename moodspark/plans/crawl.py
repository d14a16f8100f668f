"""Ingest jobs over the raw crawl and the decoded crawl records.

Each function takes a session and the folder that holds the input tables and
returns the job's result as a DataFrame.  The ingest jobs also write their
outputs when given target folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions.keys import crawl_batch
from moodspark.operators.posts import POST_FIELDS, drop_incomplete, english_posts, filter_min_length, is_complete
from moodspark.plans.tables import table
from moodspark.session import work_path
from moodspark.sources.crawl import accepted, classify_crawl_lines, decode_crawl_lines, quarantine_lines, read_crawl_files, read_crawl_lines, rejected
from moodspark.sources.posts import write_posts

TWEET_COLUMNS = [
    "id",
    "created_at",
    "timestamp_ms",
    "lang",
    "text",
    "user_id",
    "screen_name",
    "source",
    "retweet_of",
    "file_name",
    "line_no",
    "received_at",
]


def parse_crawl_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every crawl line that is exactly one JSON object, decoded into typed fields."""
    return decode_crawl_lines(table(spark, root, "crawl_lines"))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Crawl lines that ingestion rejects, with the reason and the line unchanged."""
    return quarantine_lines(table(spark, root, "crawl_lines"))


def batch_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files and lines (broken lines included) per batch key of the file name."""
    lines = table(spark, root, "crawl_lines")
    return (
        lines.groupBy(crawl_batch(F.col("file_name")).alias("batch"))
        .agg(F.countDistinct("file_name").alias("files"), F.count("*").alias("lines"))
    )


BATCH_LINE_COUNTS_SQL = r"""
SELECT regexp_extract(file_name, '([^.]*)\.[^.]*$', 1) AS batch,
       count(DISTINCT file_name) AS files, count(*) AS lines
FROM crawl_lines GROUP BY 1
"""


def ingest_lines(lines: DataFrame, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Complete English posts of ``(file_name, line_no, line)`` rows.

    With ``out`` the posts are written as JSON lines below ``out/batch=*``
    and with ``quarantine`` the rejected lines go to their own output; both
    replace what a previous run wrote.  The lines are then decoded once, into
    a table below the checkpoint folder that all outputs and the returned
    posts read.
    """
    classified = classify_crawl_lines(lines)
    if out is not None or quarantine is not None:
        spark = lines.sparkSession
        path = work_path(spark, "decoded-lines")
        classified.write.parquet(path)
        classified = spark.read.schema(classified.schema).parquet(path)
    kept = accepted(classified).where(is_complete() & (F.col("lang") == "en")).select(
        "file_name", "line_no", "batch", "id", "text", "lang", "created_at"
    )
    if out is not None:
        write_posts(kept, out)
    if quarantine is not None:
        rejected(classified).write.mode("overwrite").json(quarantine)
    return kept


def ingest_crawl(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Complete English posts from the ``crawl_lines`` table; see :func:`ingest_lines` for the outputs."""
    return ingest_lines(table(spark, root, "crawl_lines"), out, quarantine)


def ingest_crawl_files(spark: SparkSession, folder: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Complete English posts from a folder of crawl files (gzip or plain JSON lines), as :func:`ingest_lines` gives them."""
    return ingest_lines(read_crawl_files(spark, folder), out, quarantine)


def ingest_crawl_folder(spark: SparkSession, folder: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Complete English posts of all crawl files in ``folder``, without line numbers.

    Numbering lines needs a second look at every file; this reads each once.
    Outputs are those of :func:`ingest_lines`.
    """
    return ingest_lines(read_crawl_lines(spark, folder), out, quarantine).drop("line_no")


def drop_incomplete_posts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records with id, text, lang and created_at all present."""
    return drop_incomplete(table(spark, root, "tweets"), POST_FIELDS).select(*TWEET_COLUMNS)


DROP_INCOMPLETE_POSTS_SQL = """
SELECT id, created_at, timestamp_ms, lang, text, user_id, screen_name, source, retweet_of,
       file_name, line_no, received_at
FROM tweets
WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL AND created_at IS NOT NULL
"""


def english(spark: SparkSession, root: str) -> DataFrame:
    """Complete posts whose language is exactly 'en', with the batch."""
    return english_posts(table(spark, root, "tweets"))


ENGLISH_POSTS_SQL = r"""
SELECT id, text, lang, created_at, regexp_extract(file_name, '([^.]*)\.[^.]*$', 1) AS batch,
       file_name, line_no
FROM tweets
WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL AND created_at IS NOT NULL
  AND lang = 'en'
"""


def ingest_funnel_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows, notices, incomplete, non-English and kept posts."""
    t = table(spark, root, "tweets")
    complete = is_complete()
    return t.groupBy(crawl_batch(F.col("file_name")).alias("batch")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("id").isNull()).alias("notices"),
        F.count_if(~complete).alias("incomplete"),
        F.count_if(complete & (F.col("lang") != "en")).alias("non_english"),
        F.count_if(complete & (F.col("lang") == "en")).alias("kept"),
    )


INGEST_FUNNEL_BY_BATCH_SQL = r"""
SELECT regexp_extract(file_name, '([^.]*)\.[^.]*$', 1) AS batch,
       count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS notices,
       count(*) FILTER (WHERE id IS NULL OR text IS NULL OR lang IS NULL OR created_at IS NULL) AS incomplete,
       count(*) FILTER (WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL
                        AND created_at IS NOT NULL AND lang <> 'en') AS non_english,
       count(*) FILTER (WHERE id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL
                        AND created_at IS NOT NULL AND lang = 'en') AS kept
FROM tweets GROUP BY 1
"""


def posts_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Posts and distinct ids per language code (null as its own row)."""
    t = table(spark, root, "tweets")
    return (
        t.where(F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("lang")
        .agg(F.count("*").alias("posts"), F.countDistinct("id").alias("distinct_ids"))
    )


POSTS_BY_LANGUAGE_SQL = """
SELECT lang, count(*) AS posts, count(DISTINCT id) AS distinct_ids
FROM tweets WHERE id IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL
GROUP BY lang
"""


def min_length_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose text has at least 20 code points."""
    t = table(spark, root, "tweets")
    return filter_min_length(t.where(F.col("text").isNotNull())).select("id", "text", "lang", "file_name", "line_no")


FILTER_MIN_LENGTH_SQL = """
SELECT id, text, lang, file_name, line_no FROM tweets WHERE length(text) >= 20
"""
