"""Filters over decoded posts: completeness, language, length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodspark.functions.keys import crawl_batch
from moodspark.functions.text import code_points

POST_FIELDS = ("id", "text", "lang", "created_at")
MIN_LENGTH = 20


def is_complete(cols: tuple[str, ...] = POST_FIELDS) -> Column:
    """True when every one of ``cols`` is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def drop_incomplete(df: DataFrame, cols: tuple[str, ...] = POST_FIELDS) -> DataFrame:
    """Drop rows with a null in any of ``cols``; empty strings stay."""
    return df.where(is_complete(cols))


def is_language(lang: str = "en") -> Column:
    """Exact, case-sensitive language match ('en-gb' is not 'en')."""
    return F.col("lang") == lang


def english_posts(df: DataFrame, lang: str = "en") -> DataFrame:
    """Complete posts in ``lang`` with the four post fields, the batch and the file position."""
    return df.where(is_complete() & is_language(lang)).select(
        "id",
        "text",
        "lang",
        "created_at",
        crawl_batch(F.col("file_name")).alias("batch"),
        "file_name",
        "line_no",
    )


def filter_min_length(df: DataFrame, n: int = MIN_LENGTH, col: str = "text") -> DataFrame:
    """Keep rows whose ``col`` has at least ``n`` code points (inclusive)."""
    return df.where(code_points(F.col(col)) >= n)
