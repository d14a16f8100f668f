"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

The mix is a number of blocks of equally many words.  Sources win blocks by the
highest quotients of their targets, and spread them evenly over their shards.
Each shard takes whole passes over its blocks, and for the rest a run of blocks
from a seeded start, in a seeded order of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodspark.llm.order import running_sum
from moodspark.llm.store import stored
from moodspark.llm.words import WORD_PATTERN

#: Words in a block, and blocks in a shard.
BLOCK, SHARD = 64, 1024


def targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``: shares of the total by weight, none above ``most`` times its size.

    What a capped source leaves is shared among the others by weight.  Sources
    are capped in order of size per weight, so one ordered pass finds them all.
    The table has one row per source.
    """
    room = F.col("source_size") * most / F.col("weight")
    before = Window.orderBy(room, "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    used = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = sources.withColumns({"_total": F.sum("source_size").over(everything), "_room": room})
    rows = rows.withColumn("_level", (F.col("_total") - used) / weight_left)
    # the first source with room for its share sets the level for all after it
    level = F.min(F.when(F.col("_room") >= F.col("_level"), F.struct("_room", "rank", "_level"))).over(everything)["_level"]
    share = F.least(F.col("source_size") * most, F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return rows.withColumn("target", share.cast("double")).drop("_total", "_room", "_level")


def apportion(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``seats``: blocks of the mix per source, won by the highest quotients target / (2 seats + 1).

    A source's seats lie within a known distance of its plain share, so only the
    quotients of that band are ranked: about two per source.
    """
    whole = Window.partitionBy()
    rows = sources.withColumns({"_q": F.col("target") / block, "_n": F.count("*").over(whole)})
    rows = rows.withColumn("_all", F.round(F.sum("_q").over(whole)))
    slack = F.col("_q") * F.col("_n") / F.greatest(F.col("_all"), F.lit(1)) + 1
    low = F.greatest(F.lit(0), F.floor(F.col("_q") - slack)).cast("long")
    rows = rows.withColumns({"_low": low, "_high": F.when(F.col("_q") > 0, F.ceil(F.col("_q") + slack)).otherwise(0).cast("long")})
    open_seats = F.col("_all") - F.sum("_low").over(whole)
    rows = rows.withColumn("_open", open_seats)
    bids = rows.where("_high > _low").select("rank", "_q", "_open", F.explode(F.expr("sequence(_low, _high - 1)")).alias("_s"))
    place = F.row_number().over(Window.orderBy(F.desc(F.col("_q") / (2 * F.col("_s") + 1)), "rank"))
    won = bids.withColumn("_place", place).where("_place <= _open").groupBy("rank").agg(F.count("*").alias("_won"))
    seats = F.col("_low") + F.coalesce("_won", F.lit(0))
    return rows.join(won, "rank", "left").withColumn("seats", seats).drop("_q", "_n", "_all", "_low", "_high", "_open", "_won")


def _overlap(low: Column, high: Column, start: Column, end: Column) -> Column:
    return F.greatest(F.lit(0), F.least(high, end) - F.greatest(low, start))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Sources in code point order, null last, weigh ``weights``, repeating.  The
    mix has as many words as all documents together; no source is taken more
    than ``most`` times.  Returns per input row ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (its source's words in the mix) and ``taken``
    (words taken from it, repeats counted, at most ``most`` times its size).
    Blocks may cut a document.  Null and blank texts have size 0 and give
    nothing.  Other columns are ignored; the same rows and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    rows = stored(rows, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.element_at(cycle, F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1))
    sources = stored(apportion(targets(sources, most)), "sources")
    total = sources.agg(F.sum("documents")).first()[0] or 0

    placed = running_sum(rows, total, "source", F.col("size"), ["doc_id", "size"], seed, "at")
    known = sources.select(F.col("source").alias("_source"), "source_size", "target", "seats")
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    words = BLOCK * SHARD
    last = F.greatest(F.col("at"), F.col("at") + F.col("size") - 1)
    parts = placed.withColumn("shards", F.sequence(F.expr(f"at div {words}"), F.floor(last / words).cast("long")))

    def from_shard(shard: Column) -> Column:
        shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / words)).cast("long")
        begin = shard * words
        length = F.least(F.col("source_size") - begin, F.lit(words))
        blocks = F.greatest(F.lit(1), F.ceil(length / BLOCK)).cast("long")
        # every shard's quota follows its place in the source, so quotas differ by one block at most for equal shards
        all_blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK)).cast("decimal(20,0)")
        upto = F.floor(F.col("seats").cast("decimal(18,0)") * F.least(shard * SHARD + SHARD, all_blocks) / all_blocks)
        since = F.floor(F.col("seats").cast("decimal(18,0)") * (shard * SHARD) / all_blocks)
        quota = F.least((upto - since).cast("long"), blocks * most)
        passes, more = F.floor(quota / blocks), quota % blocks
        first = F.pmod(F.xxhash64(F.lit(seed), "source", shard, shards), blocks)
        low = F.greatest(F.col("at") - begin, F.lit(0))
        high = F.least(F.col("at") + F.col("size") - begin, length)
        end = first + more
        run = _overlap(low, high, first * BLOCK, end * BLOCK) + _overlap(low, high, F.lit(0), (end - blocks) * BLOCK)
        return (passes * F.greatest(high - low, F.lit(0)) + run).cast("long")

    taken = F.aggregate(F.transform("shards", from_shard), F.lit(0).cast("long"), lambda a, b: a + b)
    return parts.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", taken.alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents with source weights 5, 2 and 1, repeating."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))
