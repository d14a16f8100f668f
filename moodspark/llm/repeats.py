"""Runs of periodically repeated words, found with string synchronising sets.

Words are numbered, and all texts of a slice form one array with a different
separator after each, so no run crosses texts.  For every scale (a power of
two) a synchronising set picks positions by hashes of the words that follow:
equal surroundings are picked alike, and only a few positions in each stretch
of that length are.  Two picked positions in a row with equal surroundings
propose their distance as a period, and the words themselves settle how far it
holds.  Highly periodic stretches would have too many equal hashes to pick
from; their short periods are found by comparing the words with themselves,
and larger scales leave them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodspark.llm.words import mix, slices

#: A run has at least this many words, and this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Periods below this are found by direct comparison; it is also the first scale.
SHORT = 8
_FAR = np.uint64(2**64 - 1)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values begin and end."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].view(np.int8)))
    return edges[::2], edges[1::2]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value among each position and the ``width - 1`` after it."""
    n = len(values)
    blocks = np.full(-(-(n + width) // width) * width, _FAR)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : n + width - 1])


def _same(words: np.ndarray, at: int, shift: int, step: int) -> int:
    """How many words from ``at`` on, in the direction ``step``, equal those ``shift`` further."""
    done, size = 0, 64
    while True:
        if step > 0:
            size = min(size, len(words) - shift - at - done)
            a = words[at + done : at + done + size] != words[at + done + shift : at + done + shift + size]
        else:
            size = min(size, at + 1 - done)
            end = at + 1 - done
            a = (words[end - size : end] != words[end - size + shift : end + shift])[::-1]
        if size <= 0:
            return done
        if a.any():
            return done + int(np.argmax(a))
        done, size = done + size, size * 4


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All maximal runs as rows (start, length, smallest period), by start, then period.

    ``longest`` is the greatest number of words in which a run can lie, if known.
    """
    found: dict[tuple[int, int], int] = {}  # by start and end; the smallest period comes first
    limit = min(longest or len(words), len(words)) // LEAST_TIMES  # no period is longer
    for period in range(1, min(SHORT - 1, limit) + 1):
        starts, ends = _stretches(words[:-period] == words[period:])
        long = ends - starts + period >= max(LEAST_WORDS, LEAST_TIMES * period)
        for start, end in zip(starts[long].tolist(), (ends[long] + period).tolist(), strict=True):
            found.setdefault((start, end), period)
    names, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1  # of the ``scale`` words from each position on
    while scale <= limit:
        following = np.zeros_like(names)
        following[:-scale] = names[scale:]
        double = mix(names * np.uint64(0x9E3779B97F4A7C15) + (following ^ (following >> np.uint64(29))))
        if scale >= SHORT:
            _periods_from(words, names, double, scale, found)
        names, scale = double, 2 * scale
    return np.array(sorted((s, e - s, p) for (s, e), p in found.items()), np.int64).reshape(-1, 3)


def _periods_from(words: np.ndarray, names: np.ndarray, double: np.ndarray, scale: int, found: dict[tuple[int, int], int]) -> None:
    """Add the runs with periods from ``scale`` to twice that, given the names of words at both lengths."""
    whole = len(words) - 2 * scale + 1
    periodic = np.zeros(len(words) + 1, np.int32)
    for (start, end), period in found.items():
        if 4 * period <= scale <= end - start:
            periodic[start] += 1
            periodic[end - scale + 1] -= 1
    hashes = np.where(np.cumsum(periodic[:-1]) > 0, _FAR, names)
    least = _least(hashes, scale + 1)[:whole]
    picked = np.flatnonzero((least != _FAR) & ((hashes[:whole] == least) | (hashes[scale : scale + whole] == least)))
    order = picked[np.argsort(double[picked], kind="stable")]
    period = np.diff(order)
    near = (double[order[1:]] == double[order[:-1]]) & (period >= scale) & (period < 2 * scale)
    at, period = order[:-1][near], period[near]
    order = np.lexsort((at, period))
    last, reach = 0, 0
    for i, p in zip(at[order].tolist(), period[order].tolist(), strict=True):
        if p == last and i + p < reach:
            continue  # within the stretch just measured
        start = i + 1 - _same(words, i, p, -1)
        end = i + _same(words, i, p, 1) + p
        last, reach = p, end
        if end - start >= LEAST_TIMES * p:
            found.setdefault((start, end), p)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find runs of repeated words in whole texts, and the texts with one period left of each.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least 6 words and 4 periods that can't be extended; its
    period is the smallest.  Returns ``doc_id``, ``runs`` (an array of
    ``start``, ``length`` and ``period``, by start, then period) and
    ``collapsed`` (the words that no run repeats, with single spaces).  Null
    and blank texts have no runs and an empty ``collapsed``.  Repeated rows are
    each returned; ids may be null; other columns are ignored.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t.split() for t in part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()]
                number: dict[bytes, int] = {}
                free = count()
                codes = np.fromiter((c for t in texts for c in (*(number[w] if w in number else number.setdefault(w, next(free)) for w in t), next(free))), np.int64)
                sizes = np.array([len(t) for t in texts])
                begins = np.cumsum(sizes + 1) - sizes - 1
                runs = find_runs(codes, int(sizes.max(initial=0)))
                repeated = np.zeros(len(codes) + 1, np.int32)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(repeated) == 0
                collapsed = [b" ".join(t if k.all() else [w for w, own in zip(t, k, strict=True) if own]) for t, k in ((t, kept[b : b + len(t)]) for t, b in zip(texts, begins, strict=True))]
                first = np.searchsorted(runs[:, 0], np.r_[begins, len(codes)])
                runs[:, 0] -= np.repeat(begins, np.diff(first))
                values = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run_type))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)
                texts = pa.array(collapsed, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, texts], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most repetitions (length by period), the first of equal ones; null without runs."""

    def before(a: Column, b: Column) -> Column:
        left, right = b["length"] * a["period"], a["length"] * b["period"]
        return F.when(left != right, F.when(left < right, -1).otherwise(1)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(F.signum(a["period"] - b["period"]).cast("int"))

    return F.try_element_at(F.array_sort(runs, before), F.lit(1))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("top", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws("", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
