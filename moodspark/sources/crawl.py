"""Crawl files: raw JSON lines as the collector wrote them.

The input is a table ``(file_name, line_no, line)``, one row per line of a
crawl file, or text files read with :func:`read_crawl_files`.  Decoding keeps
the file position of every line so rejected lines can be reported.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodspark.functions.keys import crawl_batch
from moodspark.operators.datasets import number_rows
from moodspark.session import file_system
from moodspark.sources.jsonlines import has_key, integer_field, string_field, with_object

CRAWL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

DECODED_COLUMNS = [
    "file_name",
    "line_no",
    "kind",
    "id",
    "id_str",
    "text",
    "lang",
    "created_at",
    "timestamp_ms",
    "source",
    "user_id",
    "screen_name",
]


def read_crawl_files(spark: SparkSession, path: str) -> DataFrame:
    """Read crawl text files (gzip or plain) into ``(file_name, line_no, line)``.

    A file may be read in several splits, and splits of different files
    share partitions in any order, so a line's place in its file is (start
    of its split, position inside the split).  Lines are numbered per file
    with one chunk per split (see :func:`moodspark.operators.datasets.number_rows`),
    so a large file is numbered by as many tasks as it has splits.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(raw, ["file_name"], ["_split", "_pos"], out="line_no", chunk=F.col("_split"))
    return numbered.select("file_name", "line_no", "line")


def write_crawl_files(lines: DataFrame, folder: str) -> None:
    """Lay ``(file_name, line_no, line)`` rows out as a crawler does: one gzip text file per ``file_name``.

    Each file is written by one task, in ``line_no`` order, below a staging
    folder; finished files then get their names in ``folder``, which must be
    new.  A line break inside a value ends a line of the file.
    """
    spark = lines.sparkSession
    fs, target = file_system(spark, folder)
    if fs.exists(target):
        raise FileExistsError(folder)
    staging = f"{folder}.staging-{uuid.uuid4().hex[:12]}"
    rows = lines.select("file_name", "line_no", "line").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    rows.select("file_name", "line").write.partitionBy("file_name").option("compression", "gzip").option("maxRecordsPerFile", 0).text(staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(target)
    for file in fs.listStatus(path(staging)):
        key, _, name = file.getPath().getName().partition("=")
        if key != "file_name":
            continue
        for part in fs.listStatus(file.getPath()):
            fs.rename(part.getPath(), path(target, unquote(name)))
    fs.delete(path(staging), True)


def read_crawl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all crawl files in ``folder`` with the name of their file, not numbered (``line_no`` is null)."""
    return spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )


def _kind(obj: Column) -> Column:
    return (
        F.when(has_key(obj, "text"), "post")
        .when(has_key(obj, "delete"), "delete")
        .when(has_key(obj, "limit"), "limit")
        .otherwise("other")
    )


def decode_crawl_lines(lines: DataFrame) -> DataFrame:
    """Decode every line that is exactly one JSON object; other lines give no row.

    ``kind`` is 'post' when the object has a text key, else 'delete',
    'limit' or 'other'.  ``id`` is kept only when it is a JSON integer.
    Strings are decoded exactly, with no trimming or case change.
    """
    return (
        with_object(lines.select("file_name", "line_no", "line"))
        .where(F.col("_obj").isNotNull())
        .select(
            "file_name",
            "line_no",
            _kind(F.col("_obj")).alias("kind"),
            integer_field(F.col("_obj"), "$.id").alias("id"),
            string_field(F.col("_obj"), "$.id_str").alias("id_str"),
            string_field(F.col("_obj"), "$.text").alias("text"),
            string_field(F.col("_obj"), "$.lang").alias("lang"),
            string_field(F.col("_obj"), "$.created_at").alias("created_at"),
            string_field(F.col("_obj"), "$.timestamp_ms").alias("timestamp_ms"),
            string_field(F.col("_obj"), "$.source").alias("source"),
            integer_field(F.col("_obj"), "$.user.id").alias("user_id"),
            string_field(F.col("_obj"), "$.user.screen_name").alias("screen_name"),
        )
    )


def classify_crawl_lines(lines: DataFrame) -> DataFrame:
    """Every line with its post fields and ``reason``: 'malformed', 'no_text' or null when accepted.

    One decode serves both the kept posts and the quarantine; ``line`` stays
    only where the line is rejected.
    """
    parsed = with_object(lines.select("file_name", "line_no", "line"))
    obj = F.col("_obj")
    fields = parsed.select(
        "file_name",
        "line_no",
        "line",
        crawl_batch(F.col("file_name")).alias("batch"),
        integer_field(obj, "$.id").alias("id"),
        string_field(obj, "$.text").alias("text"),
        string_field(obj, "$.lang").alias("lang"),
        string_field(obj, "$.created_at").alias("created_at"),
        F.when(obj.isNull(), "malformed").when(string_field(obj, "$.text").isNull(), "no_text").alias("reason"),
    )
    return fields.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def rejected(classified: DataFrame) -> DataFrame:
    """The rejected lines of :func:`classify_crawl_lines`, unchanged, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def accepted(classified: DataFrame) -> DataFrame:
    """The posts of :func:`classify_crawl_lines`."""
    return classified.where(F.col("reason").isNull()).drop("reason", "line")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingestion rejects: 'malformed' (not exactly one object) or 'no_text'."""
    return rejected(classify_crawl_lines(lines))


def crawl_posts(lines: DataFrame) -> DataFrame:
    """Decoded posts with the four post fields; notices and broken lines give no row."""
    return accepted(classify_crawl_lines(lines))
