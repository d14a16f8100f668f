"""Intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from moodspark.session import file_system, work_path

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside the block delete their shuffle files when they finish."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only its own unfinished tasks.  The shuffle files of the
    write go with its end, not whenever the driver collects garbage.
    """
    path = work_path(df.sparkSession, name)
    if _made.get() is not None:
        _made.get().append(path)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that are stored inside the block at its end, but for those it hands out.

    The block stores what outlives it with the function that it is given.
    """
    outer = _made.get()
    own: list[str] = []
    token = _made.set(own)

    def keep(df: DataFrame, name: str) -> DataFrame:
        inner = _made.set(outer)
        try:
            return stored(df, name)
        finally:
            _made.reset(inner)

    try:
        yield keep
    finally:
        _made.reset(token)
        for path in own:
            fs, target = file_system(spark, path)
            fs.delete(target, True)
