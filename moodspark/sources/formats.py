"""Line formats for instances, models and predictions, as readers and writers.

* instance:   ``<doc_id> <pos|neg> <f1> <f2> ...`` (single spaces)
* model:      ``(<feature>,<weight>)`` with JVM double notation
* prediction: ``(<doc_id>,<gold>,<score>,<predicted>)`` with pos/neg

Readers take a ``(file_name, line_no, line)`` table, so every part file of a
run counts.  Writers replace their target folder at write time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.functions.keys import class_name, class_of, run_name, stem_batch


def _line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, and one string column for each ``name=value`` folder level below ``path``."""
    folders = spark.read.text(path).columns[1:]
    schema = ", ".join(f"`{c}` string" for c in ["value", *folders])
    return spark.read.schema(schema).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        *folders,
    )


# -- instances ---------------------------------------------------------------


def parse_instance_lines(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(file_name, line_no, doc_id, label, features)`` from instance lines, and the columns ``carry``.

    Trailing spaces are removed first, so a line without features gives an
    empty list, never a 0 feature.  Label 1 is 'pos'; anything else is 0.
    """
    parts = F.split(F.rtrim(F.col("line")), " ")
    return lines.select(
        "file_name",
        "line_no",
        F.element_at(parts, 1).alias("doc_id"),
        class_of(F.try_element_at(parts, F.lit(2))).alias("label"),
        F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0))).cast("array<int>").alias("features"),
        *carry,
    )


def instance_batch(file_name: Column) -> Column:
    """The batch of an instance file ('indexed/<batch>.indexed')."""
    return stem_batch(file_name)


def instance_line(doc_id: Column, y: Column, features: Column) -> Column:
    """Format one instance line."""
    return F.concat_ws(" ", doc_id, class_name(y), F.array_join(features.cast("array<string>"), " "))


def write_instances(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``doc_id label f...`` lines (label as 0/1 column ``label``), replacing ``path``."""
    cols = list(partition_by or [])
    out = df.select(
        *[F.col(c) for c in cols],
        instance_line(F.col("doc_id"), F.col("label"), F.col("features")).alias("value"),
    )
    out.write.mode("overwrite").partitionBy(*cols).text(path)


def read_instances(spark: SparkSession, path: str) -> DataFrame:
    """Read instance text files, with the ``batch``, ``split`` and ``year`` that their folders name.

    Files outside batch folders have their own name up to its first dot as
    ``batch``; ``split`` and ``year`` are null where no folder names them.
    Filters on columns that folders name skip the other folders.
    """
    lines = _line_table(spark, path)
    missing = {"batch": instance_batch(F.col("file_name")), "split": F.lit(None).cast("string"), "year": F.lit(None).cast("string")}
    lines = lines.withColumns({name: c for name, c in missing.items() if name not in lines.columns})
    return parse_instance_lines(lines, ("batch", "split", "year"))


# -- models ------------------------------------------------------------------


def parse_model_lines(lines: DataFrame) -> DataFrame:
    """``(run, feature, weight)`` from '(feature,weight)' lines of every part file."""
    m = F.regexp_extract(F.col("line"), r"^\s*\(\s*(-?\d+)\s*,\s*([^)]*?)\s*\)\s*$", 1)
    w = F.regexp_extract(F.col("line"), r"^\s*\(\s*(-?\d+)\s*,\s*([^)]*?)\s*\)\s*$", 2)
    return lines.select(
        run_name(F.col("file_name")).alias("run"),
        m.cast("int").alias("feature"),
        w.cast("double").alias("weight"),
    )


def model_line(feature: Column, weight: Column) -> Column:
    """Format '(feature,weight)'; Spark prints doubles as the JVM does (1.0E-4)."""
    return F.concat(F.lit("("), feature.cast("string"), F.lit(","), weight.cast("string"), F.lit(")"))


def write_model(model: DataFrame, path: str, fmt: str = "text") -> None:
    """Write a ``(feature, weight)`` model, replacing ``path``.

    ``text`` gives the '(feature,weight)' line format; ``parquet`` keeps
    the typed table.
    """
    if fmt == "text":
        model.select(model_line(F.col("feature"), F.col("weight")).alias("value")).write.mode(
            "overwrite"
        ).text(path)
    elif fmt == "parquet":
        model.select("feature", "weight").write.mode("overwrite").parquet(path)
    else:
        raise ValueError("fmt must be 'text' or 'parquet'")


def read_model(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read every part file of a saved model into ``(feature, weight)``."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("feature", "weight")
    lines = spark.read.text(path).select(F.lit("models/run/part").alias("file_name"), F.col("value").alias("line"))
    return parse_model_lines(lines).select("feature", "weight")


# -- predictions -------------------------------------------------------------

_PREDICTION = r"^\s*\((.*),([^,]*),([^,]*),([^,]*)\)\s*$"


def parse_prediction_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, run, doc_id, gold, score, predicted)`` from prediction lines."""

    def part(i: int) -> Column:
        return F.regexp_extract(F.col("line"), _PREDICTION, i)

    return lines.select(
        "file_name",
        "line_no",
        run_name(F.col("file_name")).alias("run"),
        part(1).alias("doc_id"),
        class_of(part(2)).alias("gold"),
        part(3).cast("double").alias("score"),
        class_of(part(4)).alias("predicted"),
    )


def prediction_line(doc_id: Column, gold: Column, score: Column, predicted: Column) -> Column:
    """Format '(doc_id,gold,score,predicted)' with pos and neg."""
    return F.concat(
        F.lit("("),
        F.concat_ws(",", doc_id, class_name(gold), score.cast("string"), class_name(predicted)),
        F.lit(")"),
    )


def write_predictions(pred: DataFrame, path: str) -> None:
    """Write ``(doc_id, gold, score, prediction)`` rows as prediction lines, replacing ``path``."""
    pred.select(
        prediction_line(F.col("doc_id"), F.col("gold"), F.col("score"), F.col("prediction")).alias("value")
    ).write.mode("overwrite").text(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction text files written by :func:`write_predictions`."""
    lines = spark.read.text(path).select(
        F.lit("predictions/run/part").alias("file_name"),
        F.lit(0).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_prediction_lines(lines).drop("file_name", "line_no", "run")
