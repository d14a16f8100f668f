"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder of input tables)`` and returns a table
that is written and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.languages import NONE, identify
from moodspark.llm.mixing import mix
from moodspark.llm.near_text import near_duplicates
from moodspark.llm.packing import pack
from moodspark.llm.quality import learn_quality, quality_score
from moodspark.llm.store import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or in no known language."""
    found = identify(docs, prefix="_language")
    return found.where((F.col("_language") != NONE) & (F.length(F.trim("text")) > 0)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality threshold."""
    ranking = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), ranking) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows.

    Ids may be null or repeated, so a row is known by its content.
    """
    known = docs.withColumn("_key", F.xxhash64(*docs.columns))
    found = near_duplicates(known, id_col="_key").withColumnRenamed("doc_id", "_key")
    left = known.join(found.where("not kept").select("_key").distinct(), "_key", "left_anti")
    if not found.where("kept").groupBy("_key").count().where("count > 1").isEmpty():
        left = left.dropDuplicates(["_key"])
    return left.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources have their target weights.

    A part of a document counts as a chance to take all of it, so that long
    documents, of which the mix takes equal parts, are kept in proportion.
    """
    # ids may be null or repeated, so a row is known by its content
    known = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    taken = mix(known, id_col="_key").where("size > 0").select(F.col("doc_id").alias("_key"), (F.col("taken") / F.col("size")).alias("_share"))
    chance = F.pmod(F.xxhash64("_key", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    times = taken.groupBy("_key").agg(F.avg("_share").alias("_share"))
    times = times.select("_key", F.floor(F.col("_share") + chance).cast("int").alias("_copies")).where("_copies > 0")
    repeated = known.join(times, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
