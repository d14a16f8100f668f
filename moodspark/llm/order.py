"""Running sums in a seeded order, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are summed together; a group is cut into as many chunks as the whole table needs.
CHUNK_ROWS = 1000


def running_sum(rows: DataFrame, total_rows: int, group: str, value: Column, order: list[str], seed: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``group`` in a seeded order.

    Rows are ordered by a hash of the seed and the ``order`` columns.  A table of
    sums per hash chunk gives each chunk its start, so only the rows of one chunk
    are sorted together.  Null groups are a group.
    """
    chunks = -(-total_rows // CHUNK_ROWS) or 1
    mixed = F.xxhash64(F.lit(seed), *order)
    rows = rows.withColumns({"_v": value, "_h": mixed, "_c": F.pmod(mixed, F.lit(chunks)), "_g": F.xxhash64(group, F.col(group).isNull())})
    sums = rows.groupBy("_g", "_c").agg(F.sum("_v").alias("_s"))
    earlier = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_g", "_c", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_g", "_c").orderBy("_h", *order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["_g", "_c"]).withColumn(out, F.col("_start") + F.coalesce(F.sum("_v").over(inside), F.lit(0)))
    return placed.drop("_v", "_h", "_c", "_g", "_start")
