"""Dataset building: numbering, class balance, train/test split, ordering, sampling.

Positions within a batch are computed without sending a whole batch to one
task.  Rows are cut into chunks of consecutive order values, the chunk sizes
are counted (a small table), a running sum over the chunks gives each chunk's
offset, and rows are numbered inside their chunk.  A batch that holds a third
of the corpus is then numbered by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodspark.functions.keys import year_of
from moodspark.functions.random import row_hash, uniform

CHUNK_ROWS = 1 << 16
HASH_CHUNK_SHIFT = 44
SHUFFLE_TAG = 0x5348
TEST_SLOTS = (0, 1)
SPLIT_MODULUS = 10


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where nulls match nulls; the right side's keys are dropped."""
    lcols = left.columns
    rest = [c for c in right.columns if c not in keys]
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    return l.join(r, cond, "inner").select(*[F.col(f"_l.{c}") for c in lcols], *[F.col(f"_r.{c}") for c in rest])


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list[str],
    out: str = "n",
    chunk: Column | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``by`` group, in ``order`` order.

    ``chunk`` must be non-decreasing along ``order`` within a group; by
    default it is the last order column divided by ``chunk_rows``, which
    suits line numbers.
    """
    if chunk is None:
        chunk = F.floor(F.col(order[-1]) / chunk_rows)
        chunk_keys = order[:-1]
    else:
        chunk_keys = []
    d = df.withColumn("_chunk", chunk.cast("bigint"))
    keys = list(by) + chunk_keys + ["_chunk"]
    counts = d.groupBy(*keys).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy(*(chunk_keys + ["_chunk"])).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(d, offsets, keys)
    within = Window.partitionBy(*keys).orderBy(*order)
    return joined.withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("bigint")).drop(
        "_chunk", "_offset"
    )


def class_counts(df: DataFrame, by: str = "batch", label: str = "label") -> DataFrame:
    """Positives, negatives, minority and majority per ``by`` (a missing class counts 0)."""
    return (
        df.groupBy(by)
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) != 1).alias("negatives"),
        )
        .withColumns(
            {
                "minority": F.least("positives", "negatives"),
                "majority": F.greatest("positives", "negatives"),
            }
        )
    )


def positions(
    df: DataFrame,
    by: str = "batch",
    order: list[str] | None = None,
    label: str = "label",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add every position the dataset rules need, from one pass over the rows.

    ``n``: position within ``by`` in ``order`` (ids); ``class_rank``: position
    within ``(by, label)``; ``kept``: ``class_rank < minority``, the balance
    rule; ``i``: position among the kept rows of ``by`` across both classes
    (the split counter; only meaningful for kept rows).  Label 1 is the
    positive class, anything else negative.

    Rows are cut into chunks of ``chunk_rows`` consecutive line numbers per
    file.  A small table of rows per (by, class, chunk) gives each chunk its
    offsets and how many rows of each class it keeps (a chunk keeps the
    first ones, because class ranks grow in order).  One running count per
    class inside each chunk then yields all four positions, so the rows are
    read once and no group larger than a chunk meets in one task.
    """
    order = order or ["file_name", "line_no"]
    chunk_keys = order[:-1]
    pos = (F.col(label) == 1).cast("int")
    d = df.withColumns({"_chunk": F.floor(F.col(order[-1]) / chunk_rows).cast("bigint"), "_pos": F.coalesce(pos, F.lit(0))})
    keys = [by, *chunk_keys, "_chunk"]
    counts = d.groupBy(*keys).agg(
        F.sum("_pos").cast("bigint").alias("_p"), (F.count("*") - F.sum("_pos")).cast("bigint").alias("_q")
    )
    earlier = Window.partitionBy(by).orderBy(*chunk_keys, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(by)

    def before(c: Column) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("bigint")

    offsets = counts.select(
        *keys,
        "_p",
        "_q",
        before(F.col("_p") + F.col("_q")).alias("_off_all"),
        before(F.col("_p")).alias("_off_p"),
        before(F.col("_q")).alias("_off_q"),
        (F.least(F.sum("_p").over(whole), F.sum("_q").over(whole)) - 1).alias("_cap"),
    )
    quota = offsets.withColumns(
        {
            "_k_p": F.greatest(F.lit(0), F.least(F.col("_p"), F.col("_cap") - F.col("_off_p"))),
            "_k_q": F.greatest(F.lit(0), F.least(F.col("_q"), F.col("_cap") - F.col("_off_q"))),
        }
    )
    chunks = quota.select(
        *keys,
        "_off_all",
        "_off_p",
        "_off_q",
        "_k_p",
        "_k_q",
        before(F.col("_k_p") + F.col("_k_q")).alias("_off_kept"),
    )
    running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = _null_safe_join(d, chunks, keys)
    seen_p = F.sum("_pos").over(running)
    seen = F.count("*").over(running)
    with_counts = joined.withColumns({"_seen_p": seen_p, "_seen_q": seen - seen_p})
    class_rank = F.when(
        F.col("_pos") == 1, F.col("_off_p") + F.col("_seen_p")
    ).otherwise(F.col("_off_q") + F.col("_seen_q"))
    kept_so_far = F.least(F.col("_seen_p"), F.col("_k_p")) + F.least(F.col("_seen_q"), F.col("_k_q"))
    out = with_counts.withColumns(
        {
            "n": (F.col("_off_all") + F.col("_seen_p") + F.col("_seen_q")).cast("bigint"),
            "class_rank": class_rank.cast("bigint"),
            "kept": F.when(F.col("_pos") == 1, F.col("_seen_p") <= F.col("_k_p")).otherwise(
                F.col("_seen_q") <= F.col("_k_q")
            ),
            "i": (F.col("_off_kept") + kept_so_far).cast("bigint"),
        }
    )
    return out.drop("_chunk", "_pos", "_off_all", "_off_p", "_off_q", "_k_p", "_k_q", "_off_kept", "_seen_p", "_seen_q")


def split_of(i: Column) -> Column:
    return F.when((i % SPLIT_MODULUS).isin(list(TEST_SLOTS)), F.lit("test")).otherwise(F.lit("train"))


def balance_classes(
    df: DataFrame, by: str = "batch", order: list[str] | None = None, label: str = "label"
) -> DataFrame:
    """Keep the earliest rows of each class per ``by`` while ``class_rank < minority``.

    The strict comparison keeps one row fewer per class than it could, and a
    batch with at most one row of either class keeps nothing.
    """
    return positions(df, by, order, label).where("kept").drop("n", "kept", "i")


def balance_and_split(
    df: DataFrame, by: str = "batch", order: list[str] | None = None, label: str = "label"
) -> DataFrame:
    """:func:`balance_classes`, then ``i mod 10`` in {0, 1} of the kept rows is test, from one pass of :func:`positions`."""
    kept = positions(df, by, order, label).where("kept").drop("n", "kept")
    return kept.withColumn("split", split_of(F.col("i")))


def assign_ids(df: DataFrame, by: str = "batch", order: list[str] | None = None) -> DataFrame:
    """Add ``n`` (from 1 per batch, in file order) and ``doc_id`` = batch + '-' + n."""
    order = order or ["file_name", "line_no"]
    numbered = number_rows(df, [by], order, out="n")
    return numbered.withColumn("doc_id", F.concat_ws("-", F.col(by), F.col("n").cast("string")))


def split_sizes(df: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    """Rows and class counts per ``by`` (duplicates counted)."""
    return df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) != 1).alias("negatives"),
    )


def with_year(df: DataFrame, key: str = "batch") -> DataFrame:
    return df.withColumn("year", year_of(F.col(key)))


def shuffle_positions(df: DataFrame, seed: int = 17, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Add ``position``: a seeded permutation of 1..N that ignores partitioning.

    Rows are ordered by a hash of (seed, key); the hash's top bits give the
    chunks for distributed numbering.
    """
    h = row_hash(seed, SHUFFLE_TAG, *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h)
    numbered = number_rows(
        hashed, [], ["_h", *keys], out="position", chunk=F.shiftright(F.col("_h"), HASH_CHUNK_SHIFT)
    )
    return numbered.drop("_h")


def subsample(df: DataFrame, n: int = 1000, seed: int = 17, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Exactly ``min(n, N)`` distinct rows, each equally likely, repeatable for a seed.

    Rows per hash chunk tell which chunks can hold the first ``n`` of the
    shuffled order; only their rows are shuffled and numbered.
    """
    chunk = F.shiftright(row_hash(seed, SHUFFLE_TAG, *[F.col(k) for k in keys]), HASH_CHUNK_SHIFT)
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(chunk.alias("_chunk")).count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    last = sizes.where(F.col("_before") < n).agg(F.max("_chunk"))
    candidates = df.where(chunk <= last.scalar())
    return shuffle_positions(candidates, seed, keys).where(F.col("position") <= n).drop("position")


def sample_rows(
    df: DataFrame, fraction: float, seed: int, step: int, keys: tuple[str, ...] = ("file_name", "line_no")
) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``, seeded by (seed, step)."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    return df.where(in_sample(fraction, seed, step, keys))


def in_sample(fraction: float, seed: int, step: int, keys: tuple[str, ...] = ("file_name", "line_no")) -> Column:
    """The membership test of :func:`sample_rows` as a column."""
    if fraction >= 1:
        return F.lit(True)
    return uniform(seed, step, *[F.col(k) for k in keys]) < fraction
