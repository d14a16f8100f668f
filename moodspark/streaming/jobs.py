"""The batch jobs as restartable Structured Streaming queries.

Every query reads its input folder as a file stream with a declared schema
and keeps its progress in a checkpoint below the shared checkpoint root, so a
stopped query resumes where it stopped.  Outputs are exactly-once: append
outputs use the file sink (its commit log hides files of unfinished batches),
and outputs written from ``foreachBatch`` go to one folder per batch id,
replaced when a batch is replayed after a failure.

Each ``*_stream(spark, root)`` function runs its query until the input
present now is consumed (``availableNow``) and returns the final result read
back from the output; the ``start_*`` functions leave the trigger to the
caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodspark.functions.keys import parse_created_at
from moodspark.operators.datasets import CHUNK_ROWS
from moodspark.operators.labeling import Lexicon, label_posts, weak_label
from moodspark.operators.metrics import accuracy
from moodspark.operators.posts import MIN_LENGTH, is_complete, is_language
from moodspark.functions.text import code_points
from moodspark.plans.evaluation import DEFAULT_RUN, run_model, score_posts
from moodspark.session import work_path
from moodspark.sources.crawl import crawl_posts, quarantine_lines
from moodspark.sources.formats import parse_prediction_lines

LINE_SCHEMA = "file_name string, line_no bigint, line string"
TWEET_SCHEMA = (
    "id bigint, created_at string, timestamp_ms string, lang string, text string, user_id bigint, "
    "screen_name string, source string, retweet_of bigint, file_name string, line_no bigint, "
    "received_at timestamp"
)
LATENESS = "2 hours"
LATE_SECONDS = 2 * 3600


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def source_path(spark: SparkSession, root: str, name: str) -> str:
    """The stream path of an input table: its folder, or a pattern for a one-file table."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return path if _is_dir(spark, path) else path + "*"


def read_stream(spark: SparkSession, root: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """An input table as a stream; a batch takes all files that have arrived unless it is limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(spark, root, name))


def _run(writer: DataStreamWriter) -> None:
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _epoch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch to ``path/epoch=<id>``, replacing a replay."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/epoch={epoch_id}")

    return write


def _read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _is_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", epoch bigint").parquet(path)


def by_batch(rows: DataFrame) -> DataFrame:
    """Bring the rows of a batch together, so that its folder gets one file and not one from every task.

    Rows far down a long crawl file go to further tasks.
    """
    return rows.repartition(F.col("batch"), F.floor(F.col("line_no") / CHUNK_ROWS))


# -- ingest ------------------------------------------------------------------

INGEST_COLUMNS = ["file_name", "line_no", "batch", "id", "text", "lang", "created_at"]
INGEST_SCHEMA = "file_name string, line_no bigint, batch string, id bigint, text string, lang string, created_at string"


def start_ingest_crawl(lines: DataFrame, out: str, quarantine: str, checkpoint: str) -> list[DataStreamWriter]:
    """Writers for kept posts (JSON lines per batch) and quarantined lines."""
    posts = crawl_posts(lines).where(is_complete() & is_language("en")).select(*INGEST_COLUMNS)
    kept = (
        by_batch(posts).writeStream.format("json")
        .partitionBy("batch")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/posts")
    )
    bad = (
        quarantine_lines(lines)
        .writeStream.format("json")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    return [kept, bad]


def ingest_crawl_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ingest the crawl as a stream of files; the result equals the batch ingest."""
    base = path or work_path(spark, "ingest-stream")
    lines = read_stream(spark, root, "crawl_lines", LINE_SCHEMA)
    for w in start_ingest_crawl(lines, f"{base}/posts", f"{base}/quarantine", f"{base}/checkpoint"):
        _run(w)
    return spark.read.schema(INGEST_SCHEMA).json(f"{base}/posts").select(*INGEST_COLUMNS)


# -- labelling ---------------------------------------------------------------

LABELLED_SCHEMA = (
    "id bigint, file_name string, line_no bigint, text string, label int, markers array<string>, batch string"
)


def label_tweets_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Label and clean posts as they arrive; appended one folder per batch."""
    from moodspark.plans.tables import lexicon

    base = path or work_path(spark, "label-stream")
    lex = lexicon(spark, root)
    tweets = read_stream(spark, root, "tweets", TWEET_SCHEMA)
    labelled = label_posts(tweets, lex)
    _run(
        by_batch(labelled).writeStream.format("json")
        .partitionBy("batch")
        .option("path", f"{base}/labelled")
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    out = spark.read.schema(LABELLED_SCHEMA).json(f"{base}/labelled")
    return out.select("id", "file_name", "line_no", "batch", "text", "label", "markers")


HOURLY_SCHEMA = "seen timestamp, hour timestamp, positive bigint, negative bigint"


def labelled_hours(tweets: DataFrame, lex: Lexicon) -> DataFrame:
    """Weakly labelled complete English posts with their creation hour and lateness."""
    posts = tweets.where(is_complete() & is_language("en") & (code_points(F.col("text")) >= MIN_LENGTH))
    labelled = weak_label(posts, lex)
    created = parse_created_at(F.col("created_at"))
    return (
        labelled.withColumn("created", created)
        .where(F.col("created").isNotNull())
        .withColumn(
            "late",
            F.col("received_at").cast("double") - F.col("created").cast("double") > F.lit(float(LATE_SECONDS)),
        )
    )


def hourly_label_counts_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Labelled posts per creation hour from the arriving crawl, late arrivals apart.

    On-time rows feed an hourly aggregate whose state a watermark bounds to the
    2-hour lateness limit; updated hours are written per batch.  The watermark
    follows the earlier of creation and receipt, so a post dated ahead moves it
    no further than the crawl has come.  Late rows bypass the state and are appended as they come, so
    they are counted rather than dropped.
    """
    from moodspark.plans.tables import lexicon

    base = path or work_path(spark, "hourly-stream")
    rows = labelled_hours(read_stream(spark, root, "tweets", TWEET_SCHEMA), lexicon(spark, root))
    on_time = (
        rows.where(~F.col("late"))
        .withColumn("seen", F.least("created", "received_at"))
        .withWatermark("seen", LATENESS)
        .groupBy(F.window("seen", "1 hour").alias("w"), F.date_trunc("hour", "created").alias("hour"))
        .agg(F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative"))
        .select(F.col("w.start").alias("seen"), "hour", "positive", "negative")
    )
    _run(
        on_time.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(f"{base}/on_time"))
        .option("checkpointLocation", f"{base}/checkpoint/on_time")
    )
    late = rows.where(F.col("late")).select(F.date_trunc("hour", F.col("created")).alias("hour"))
    _run(
        late.writeStream.format("parquet")
        .option("path", f"{base}/late")
        .option("checkpointLocation", f"{base}/checkpoint/late")
    )
    latest = Window.partitionBy("seen", "hour").orderBy(F.col("epoch").desc())
    counts = (
        _read_epochs(spark, f"{base}/on_time", HOURLY_SCHEMA)
        .withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .groupBy("hour")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )
    late_counts = spark.read.schema("hour timestamp").parquet(f"{base}/late").groupBy("hour").agg(
        F.count("*").alias("late")
    )
    return counts.join(late_counts, on="hour", how="full").select(
        "hour",
        F.coalesce("positive", F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce("negative", F.lit(0)).cast("bigint").alias("negative"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    )


# -- scoring -------------------------------------------------------------------

SCORE_SCHEMA = "id bigint, file_name string, line_no bigint, score double, prediction int"


def score_tweets_stream(spark: SparkSession, root: str, run: str = DEFAULT_RUN, path: str | None = None) -> DataFrame:
    """Score arriving complete English posts with a saved model loaded once per run."""
    base = path or work_path(spark, "score-stream")
    model = run_model(spark, root, run).persist()
    model.count()
    tweets = read_stream(spark, root, "tweets", TWEET_SCHEMA)

    def score_batch(batch: DataFrame, epoch_id: int) -> None:
        scored = score_posts(batch, model).select("id", "file_name", "line_no", "score", "prediction")
        scored.write.mode("overwrite").parquet(f"{base}/scores/epoch={epoch_id}")

    try:
        _run(tweets.writeStream.foreachBatch(score_batch).option("checkpointLocation", f"{base}/checkpoint"))
    finally:
        model.unpersist()
    return _read_epochs(spark, f"{base}/scores", SCORE_SCHEMA).drop("epoch")


# -- metrics -------------------------------------------------------------------

ACCURACY_SCHEMA = "run string, n bigint, correct bigint, accuracy double"


def accuracy_stream(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Per-run accuracy kept current while prediction files arrive."""
    base = path or work_path(spark, "accuracy-stream")
    lines = read_stream(spark, root, "prediction_lines", LINE_SCHEMA)
    running = accuracy(parse_prediction_lines(lines))
    _run(
        running.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(f"{base}/accuracy"))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    latest = Window.partitionBy("run").orderBy(F.col("epoch").desc())
    return (
        _read_epochs(spark, f"{base}/accuracy", ACCURACY_SCHEMA)
        .withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .drop("_r", "epoch")
    )


__all__ = [
    "accuracy_stream",
    "hourly_label_counts_stream",
    "ingest_crawl_stream",
    "label_tweets_stream",
    "score_tweets_stream",
]
