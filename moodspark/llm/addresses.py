"""Address filters by a temporal join with dated list entries.

Lists change: an entry is added on one date and removed on another.  The dated
entries become validity intervals, and every capture is judged by the entries
that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without user, port and a final dot; null if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def address_keys(url: Column, labels: list[int], folders: list[int]) -> Column:
    """What list entries can match: domains of so many ``labels``, and the host with so many leading ``folders``."""
    host = host_of(url)
    named = F.split(host, r"\.")
    path = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    domains = [F.when(F.size(named) >= n, F.array_join(F.slice(named, -n, n), ".")) for n in labels]
    paths = [F.when(F.size(parts) >= n, F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, n), "/"))) for n in folders]
    return F.when(host.isNotNull(), F.array_compact(F.array(*domains, *paths).cast("array<string>")))


def entry_depths(entries: DataFrame) -> tuple[list[int], list[int]]:
    """How many labels the listed domains have, and how many folders the listed paths: a few small numbers."""
    folders = F.size(F.split("entry", "/")) - 1
    labels = F.when(folders == 0, F.size(F.split("entry", r"\.")))
    found = entries.agg(F.collect_set(labels).alias("labels"), F.collect_set(F.when(folders > 0, folders)).alias("folders")).first()
    return sorted(found.labels), sorted(found.folders)


def validity(entries: DataFrame) -> DataFrame:
    """Dated entries to intervals: ``entry``, ``list``, ``action``, ``since`` (included) and ``until`` (excluded, or null).

    ``entries`` has ``entry`` (a domain, or a host and path), ``list``,
    ``action`` ('block' or 'allow'), ``listed`` (false when the entry is taken
    off) and ``changed_at``.  The last of several changes at one moment is that
    which takes the entry off.  Rows without an entry or a moment are ignored.
    """
    known = entries.where("entry is not null and changed_at is not null")
    changes = known.groupBy(F.lower("entry").alias("entry"), "list", "action", "changed_at").agg(F.min(F.coalesce("listed", F.lit(True))).alias("listed"))
    after = Window.partitionBy("entry", "list", "action").orderBy("changed_at")
    spans = changes.withColumn("until", F.lead("changed_at").over(after)).where("listed")
    return spans.select("entry", "list", "action", F.col("changed_at").alias("since"), "until")


def filter_addresses(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and the ``matched_entry`` and ``matched_list`` that decided.

    The longest active entry decides; of equally long ones, one that allows.
    Captures without a usable address or fetch time match nothing and are not
    blocked.  Equal pairs of address and time are judged once, so copies cost
    nothing, and an address is looked up only at depths that some entry has.  All columns and rows are kept.
    """
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).where("_url is not null and _at is not null").distinct()
    # entries match without regard to case
    spans = validity(entries)
    keys = asked.select("_url", "_at", F.explode(address_keys(F.col("_url"), *entry_depths(spans))).alias("_key")).withColumn("_key", F.lower("_key"))
    active = (F.col("_key") == F.col("entry")) & (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    matches = keys.join(spans, active)
    rank = F.struct(F.length("entry").alias("long"), (F.col("action") == "allow").alias("allow"), "entry", "list")
    decided = matches.groupBy("_url", "_at").agg(F.max(rank).alias("_by"))
    joined = captures.join(decided, (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_at")), "left")
    own = [F.col(f"`{c}`") for c in captures.columns]
    return joined.select(*own, F.coalesce(~F.col("_by.allow"), F.lit(False)).alias("blocked"), F.col("_by.entry").alias("matched_entry"), F.col("_by.list").alias("matched_list"))
