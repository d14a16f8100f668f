"""Featurizing and dataset jobs over labelled posts and instance files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions.features import DEFAULT_DIM, DEFAULT_N, char_ngrams, featurize, simple_lower
from moodspark.functions.keys import class_name, class_of, year_of
from moodspark.operators import datasets as ds
from moodspark.operators import feature_stats as fs
from moodspark.operators.labeling import Lexicon, label_posts
from moodspark.plans.tables import lexicon, table
from moodspark.sources.formats import instance_batch, parse_instance_lines, write_instances
from moodspark.functions.columns import with_columns_once
from moodspark.sources.jsonlines import string_field, with_object
from moodspark.sources.tagged import parse_tagged_lines

FEATURE_SETTINGS = {"n": DEFAULT_N, "dim": DEFAULT_DIM, "hasher": "md5", "drop_last": True}

# -- labelled post files -----------------------------------------------------


def tagged(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled lines with batch, text, label string and markers."""
    return parse_tagged_lines(table(spark, root, "tagged_lines"))


def encode_label(spark: SparkSession, root: str) -> DataFrame:
    """Class 1 for the label string exactly '1', else 0."""
    return tagged(spark, root).select("file_name", "line_no", class_of(F.col("label"), "1").alias("y"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable ids: batch + '-' + position of the valid line within its batch."""
    return ds.assign_ids(tagged(spark, root)).select("file_name", "line_no", "batch", "n", "doc_id")


def char_ngrams_of_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased character 4-grams of every labelled post, without the last."""
    return tagged(spark, root).select("file_name", "line_no", char_ngrams(simple_lower(F.col("text"))).alias("grams"))


def hash_features_of_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Hashed 4-gram feature ids of every labelled post, in gram order."""
    return tagged(spark, root).select("file_name", "line_no", featurize(F.col("text")).alias("features"))


def featurize_tagged(
    spark: SparkSession, root: str, out: str | None = None, invalid_out: str | None = None
) -> DataFrame:
    """Numbered instances ``(doc_id, label, features, batch)`` from labelled post files.

    With ``out`` the instance lines are written one folder per batch, next
    to a ``_features.json`` record of the gram length, dimension and hash.
    With ``invalid_out`` the per-file counts of skipped lines are written.
    """
    lines = table(spark, root, "tagged_lines")
    posts = parse_tagged_lines(lines)
    numbered = ds.assign_ids(posts)
    inst = numbered.select(
        "doc_id",
        class_name(class_of(F.col("label"), "1")).alias("label"),
        featurize(F.col("text")).alias("features"),
        "batch",
    )
    if out is not None:
        write_instances(
            inst.withColumn("label", class_of(F.col("label"))), out, partition_by=["batch"]
        )
        spark.createDataFrame([FEATURE_SETTINGS]).coalesce(1).write.mode("overwrite").json(f"{out}/_features.json")
    if invalid_out is not None:
        from moodspark.sources.tagged import count_invalid_tagged_lines

        count_invalid_tagged_lines(lines).write.mode("overwrite").parquet(invalid_out)
    return inst


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per year: valid lines, classes, bytes, mean characters and mean terms."""
    lines = with_object(table(spark, root, "tagged_lines").select("file_name", "line"))
    obj = F.col("_obj")
    valid = with_columns_once(
        lines, {"text": string_field(obj, "$.text"), "label": string_field(obj, "$.label")}
    ).where(F.col("text").isNotNull())
    from moodspark.functions.keys import stem_batch

    terms = F.size(F.filter(F.split(F.col("text"), r"(?U)\s+"), lambda x: x != ""))
    return valid.groupBy(year_of(stem_batch(F.col("file_name"))).alias("year")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == "1").alias("positive"),
        F.count_if(F.coalesce(F.col("label"), F.lit("")) != "1").alias("negative"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.avg(F.length("text")).alias("mean_chars"),
        F.avg(terms).alias("mean_terms"),
    )


# -- instance files ------------------------------------------------------------


def instances(spark: SparkSession, root: str) -> DataFrame:
    """Parsed instance lines with their batch."""
    parsed = parse_instance_lines(table(spark, root, "instance_lines"))
    return parsed.withColumn("batch", instance_batch(F.col("file_name")))


def parse_instances(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, line_no, doc_id, label, features)`` for every instance line."""
    return instances(spark, root).drop("batch")


def feature_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and documents of every feature id."""
    return fs.feature_frequency(instances(spark, root))


def top_features(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent feature ids."""
    return fs.top_features(instances(spark, root), k)


def distinct_features_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct feature ids per year, with exact line counts."""
    return fs.distinct_features_by_year(instances(spark, root))


def heavy_features_approx(spark: SparkSession, root: str) -> DataFrame:
    """Feature ids holding at least 1% of all occurrences, with their share."""
    return fs.heavy_features(instances(spark, root), 0.01)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positives, negatives, minority and majority per batch."""
    return ds.class_counts(instances(spark, root)).select("batch", "positives", "negatives", "minority", "majority")


PARSE_INSTANCE_LINES_SQL = r"""
SELECT file_name, line_no, parts[1] AS doc_id,
       CASE WHEN parts[2] = 'pos' THEN 1 ELSE 0 END AS label,
       list_transform(parts[3:], lambda x: CAST(x AS INTEGER)) AS features
FROM (SELECT file_name, line_no, string_split(rtrim(line, ' '), ' ') AS parts FROM instance_lines)
"""

FEATURE_FREQUENCY_SQL = f"""
WITH i AS ({PARSE_INSTANCE_LINES_SQL}),
o AS (SELECT file_name, line_no, unnest(features) AS feature FROM i)
SELECT feature, count(*) AS occurrences, count(DISTINCT (file_name, line_no)) AS docs
FROM o GROUP BY feature
"""

TOP_FEATURES_SQL = f"""
WITH f AS ({FEATURE_FREQUENCY_SQL})
SELECT rank, feature, occurrences FROM (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, feature) AS INTEGER) AS rank, feature, occurrences FROM f
) WHERE rank <= 100
"""

CLASS_COUNTS_SQL = f"""
WITH i AS ({PARSE_INSTANCE_LINES_SQL}),
b AS (SELECT regexp_extract(file_name, '(?:^|/)([^/.]*)[^/]*$', 1) AS batch, label FROM i),
c AS (SELECT batch, count_if(label = 1) AS positives, count_if(label <> 1) AS negatives FROM b GROUP BY batch)
SELECT batch, positives, negatives, least(positives, negatives) AS minority, greatest(positives, negatives) AS majority
FROM c
"""


KEPT_ROWS_SQL = f"""
WITH i AS ({PARSE_INSTANCE_LINES_SQL}),
b AS (SELECT *, regexp_extract(file_name, '(?:^|/)([^/.]*)[^/]*$', 1) AS batch FROM i),
r AS (SELECT *, row_number() OVER (PARTITION BY batch, label ORDER BY file_name, line_no) AS class_rank,
             least(count_if(label = 1) OVER (PARTITION BY batch),
                   count_if(label <> 1) OVER (PARTITION BY batch)) AS minority
      FROM b)
SELECT *, row_number() OVER (PARTITION BY batch ORDER BY file_name, line_no) AS i
FROM r WHERE class_rank < minority
"""

BALANCE_CLASSES_SQL = f"""
SELECT file_name, line_no, batch, doc_id, label, class_rank FROM ({KEPT_ROWS_SQL})
"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT file_name, line_no, batch, doc_id, label, i,
       CASE WHEN i % 10 IN (0, 1) THEN 'test' ELSE 'train' END AS split
FROM ({KEPT_ROWS_SQL})
"""

BALANCE_AND_SPLIT_SQL = f"""
SELECT doc_id, batch, label, CASE WHEN i % 10 IN (0, 1) THEN 'test' ELSE 'train' END AS split,
       features, file_name, line_no
FROM ({KEPT_ROWS_SQL})
"""


def balance_classes(spark: SparkSession, root: str) -> DataFrame:
    """Equally many instances of both classes per batch, earliest lines first."""
    kept = ds.balance_classes(instances(spark, root))
    return kept.select("file_name", "line_no", "batch", "doc_id", "label", "class_rank")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Balanced instances with their shared position ``i`` and split."""
    s = ds.balance_and_split(instances(spark, root))
    return s.select("file_name", "line_no", "batch", "doc_id", "label", "i", "split")


def balanced_split(spark: SparkSession, root: str) -> DataFrame:
    """Balanced, split instances with features, as written by :func:`balance_and_split`."""
    return ds.balance_and_split(instances(spark, root))


def balance_and_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Balanced, split instances; with ``out`` written by batch, class and split."""
    s = balanced_split(spark, root).select("doc_id", "batch", "label", "split", "features", "file_name", "line_no")
    if out is not None:
        write_instances(s, out, partition_by=["batch", "label", "split"])
    return s


def combine_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and classes per split and year; with ``out`` one instance output per split and year."""
    s = ds.with_year(balanced_split(spark, root))
    if out is not None:
        write_instances(s, out, partition_by=["split", "year"])
    return ds.split_sizes(s, ["split", "year"])


def combine_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and classes per split over all years; with ``out`` one train and one test output."""
    s = balanced_split(spark, root)
    if out is not None:
        write_instances(s, out, partition_by=["split"])
    return ds.split_sizes(s, ["split"])


def balanced_examples(posts: DataFrame, markers: Lexicon) -> DataFrame:
    """Posts labelled, cleaned, numbered per batch, balanced and split: ``(doc_id, batch, label, split, text)``.

    Ids count the labelled posts of a batch in file order, before balancing.
    """
    placed = ds.positions(label_posts(posts, markers)).where("kept")
    doc_id = F.concat_ws("-", "batch", F.col("n").cast("string"))
    return placed.select(doc_id.alias("doc_id"), "batch", "label", ds.split_of(F.col("i")).alias("split"), "text")


def build_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded crawl to balanced, featurized train and test instances, in one plan.

    Labels and cleans complete English posts, numbers them per batch (the
    receive hour) in file order, featurizes the cleaned text, then balances
    and splits each batch.  With ``out`` the instance lines are written one
    folder per split and year.
    """
    split = balanced_examples(table(spark, root, "tweets"), lexicon(spark, root)).withColumn("features", featurize(F.col("text")))
    result = split.select(
        "doc_id",
        class_name(F.col("label")).alias("label"),
        "features",
        "split",
        year_of(F.col("batch")).alias("year"),
    )
    if out is not None:
        write_instances(
            split.select("doc_id", "label", "features", "split", year_of(F.col("batch")).alias("year")),
            out,
            partition_by=["split", "year"],
        )
    return result


def shuffle_rows(spark: SparkSession, root: str, seed: int = 17) -> DataFrame:
    """A seeded permutation ``position`` of all instance lines."""
    lines = table(spark, root, "instance_lines").select("file_name", "line_no")
    return ds.shuffle_positions(lines, seed)


def subsample(spark: SparkSession, root: str, n: int = 1000, seed: int = 17) -> DataFrame:
    """Exactly ``min(n, N)`` seeded instance lines."""
    lines = table(spark, root, "instance_lines").select("file_name", "line_no")
    return ds.subsample(lines, n, seed)


def sample_batch(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17, step: int = 0) -> DataFrame:
    """The Bernoulli sample of mini-batch step ``step``."""
    lines = table(spark, root, "instance_lines").select("file_name", "line_no")
    return ds.sample_rows(lines, fraction, seed, step)
