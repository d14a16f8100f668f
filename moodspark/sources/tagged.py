"""Labelled post files: JSON lines ``{"text": ..., "label": "1"|"0", "emoji": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodspark.functions.keys import stem_batch
from moodspark.functions.columns import with_columns_once
from moodspark.sources.jsonlines import string_array_field, string_field, with_object


def parse_tagged_lines(lines: DataFrame) -> DataFrame:
    """Valid labelled lines with their position.

    A line is valid when it is exactly one JSON object whose ``text`` is a
    non-null string; other lines are skipped.  ``batch`` is the file stem.
    ``label`` is the JSON label string (null when absent or not a string)
    and ``emoji`` the list of matched markers (empty when absent).
    """
    obj = F.col("_obj")
    return (
        with_columns_once(with_object(lines.select("file_name", "line_no", "line")), {"text": string_field(obj, "$.text")})
        .where(F.col("text").isNotNull())
        .select(
            "file_name",
            "line_no",
            stem_batch(F.col("file_name")).alias("batch"),
            "text",
            string_field(obj, "$.label").alias("label"),
            string_array_field(obj, "$.emoji").alias("emoji"),
        )
    )


def count_invalid_tagged_lines(lines: DataFrame) -> DataFrame:
    """Per file, how many lines were skipped as invalid."""
    valid = string_field(F.col("_obj"), "$.text").isNotNull()
    return with_object(lines.select("file_name", "line")).groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(~F.coalesce(valid, F.lit(False))).alias("invalid")
    )
