"""Post outputs: JSON lines written one folder per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("emoji", T.ArrayType(T.StringType())),
        T.StructField("id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def write_posts(posts: DataFrame, path: str) -> None:
    """Write posts as JSON lines under ``path/batch=<batch>/``, replacing ``path``."""
    posts.write.mode("overwrite").partitionBy("batch").json(path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts written by :func:`write_posts` with the declared schema."""
    schema = T.StructType(POST_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).json(path)


def write_labelled(labelled: DataFrame, path: str) -> None:
    """Write labelled posts as ``{text, label, emoji}`` JSON lines per batch.

    ``label`` is stored as the string '1' or '0' and ``emoji`` holds the
    matched markers; id and file position are carried along.
    """
    labelled.select(
        "text",
        F.col("label").cast("string").alias("label"),
        F.col("markers").alias("emoji"),
        "id",
        "file_name",
        "line_no",
        "batch",
    ).write.mode("overwrite").partitionBy("batch").json(path)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled posts written by :func:`write_labelled`."""
    schema = T.StructType(LABELLED_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).json(path)
