"""Keys derived from file names and ids: batches, runs, years, classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "pos"
NEGATIVE = "neg"


def crawl_batch(file_name: Column) -> Column:
    """Second-to-last dot-separated part ('feed-n000.2015-07-01-13.gz' gives '2015-07-01-13')."""
    return F.regexp_extract(file_name, r"([^.]*)\.[^.]*$", 1)


def stem_batch(file_name: Column) -> Column:
    """File name after the last '/' up to its first dot ('tagged/2015-07-01-n000.txt' gives '2015-07-01-n000')."""
    return F.regexp_extract(file_name, r"(?:^|/)([^/.]*)[^/]*$", 1)


def run_name(file_name: Column) -> Column:
    """The folder after the first path part ('models/<run>/part-00000' gives '<run>')."""
    return F.regexp_extract(file_name, r"^[^/]*/([^/]*)/", 1)


def year_of(key: Column) -> Column:
    """First four characters of a batch or document id."""
    return F.substring(key, 1, 4)


def class_of(label: Column, positive: str = POSITIVE) -> Column:
    """1 when the stored label equals ``positive``, else 0 (missing labels included)."""
    return F.when(label == positive, 1).otherwise(0).cast("int")


def class_name(y: Column) -> Column:
    """'pos' for class 1, 'neg' otherwise."""
    return F.when(y == 1, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def utc_day(created_at: Column) -> Column:
    """The UTC date of a 'Wed Jul 01 12:00:00 +0000 2015' string, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(parse_created_at(created_at)) / 86_400).cast("int"))


def parse_created_at(created_at: Column) -> Column:
    """UTC timestamp of a 'Wed Jul 01 12:00:00 +0000 2015' string; null for other forms."""
    form = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
    # Spark parses month names but not weekday names, so the weekday is cut off.
    return F.when(
        created_at.rlike(form),
        F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )
