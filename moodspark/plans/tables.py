"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodspark.operators.labeling import Lexicon

_LINES = "file_name string, line_no bigint, line string"

#: Columns of the input tables, so that reading never infers them.
SCHEMAS = {
    "tweets": (
        "id bigint, created_at string, timestamp_ms string, lang string, text string, user_id bigint, "
        "screen_name string, source string, retweet_of bigint, file_name string, line_no bigint, received_at timestamp"
    ),
    "crawl_lines": _LINES,
    "tagged_lines": _LINES,
    "instance_lines": _LINES,
    "model_lines": _LINES,
    "prediction_lines": _LINES,
    "lexicon": "marker string, polarity string, ord int",
    "sweep_grid": (
        "config_id bigint, optimizer string, epochs int, lr double, reg double, fraction double, shards int, seed bigint"
    ),
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` with its declared columns, split as the scan's settings say."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_table(table(spark, root, "lexicon"))
