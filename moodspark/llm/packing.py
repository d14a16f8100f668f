"""Packing tokenized documents into fixed-length sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest.  The
rests are counted by length class; a linear program over patterns of classes
finds how often each pattern is used, with new patterns priced by a knapsack.
Only the histogram reaches the solver.  Rounded patterns are then filled by
the documents' ranks within their class.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodspark.llm.order import running_sum
from moodspark.llm.store import stored
from moodspark.llm.words import slices

#: Tokens of a sequence, and length classes: lengths are rounded up to a class, at 16 tokens each.
LENGTH, CLASSES = 2048, 128
#: The id that ends every document.
END = 1

#: How the vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@cache
def _encoding(ranks: str):
    import tiktoken

    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={SPECIAL: len(known)})


@cache
def _whole(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


def _ids(ranks: str, text: str) -> list[int]:
    """The ids of a text.  The fast encoder gives up on very long runs of white space; the full one takes them."""
    try:
        return _encoding(ranks).encode(text, allowed_special="all")
    except ValueError:
        return _whole(f"{os.path.splitext(ranks)[0]}.json").encode(text, add_special_tokens=False).ids


def _cut(ranks: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array([*_ids(ranks, text or ""), END], dtype="<u4")
                    for at in range(0, len(ids), LENGTH):
                        own = ids[at : at + LENGTH]
                        out.append((i, at, len(own), zlib.crc32(own.tobytes()), len(ids)))
                place, *values = zip(*out, strict=True)
                ids = part.column("doc_id").take(pa.array(place, pa.int32()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(v, pa.int64()) for v in values)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def _best_pattern(worth: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable filling of one sequence: unbounded knapsack over the classes 1 to CLASSES."""
    value, choice = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1, int)
    for room in range(1, CLASSES + 1):
        options = value[room - 1 :: -1][:room] + worth[:room]
        best = int(np.argmax(options))
        value[room], choice[room] = max((options[best], best + 1), (value[room - 1], 0))
    pattern, room = np.zeros(CLASSES, int), CLASSES
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= choice[room] or 1
    return value[CLASSES], pattern


def patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces per class) with how often each is used, together exactly ``demand``."""
    used = np.flatnonzero(demand)
    found: list[tuple[np.ndarray, int]] = []
    rest = demand.astype(np.int64).copy()
    if len(used):
        basis = np.diag(CLASSES // (used + 1)).astype(float)
        for _ in range(50 * len(used)):
            price = np.linalg.solve(basis.T, np.ones(len(used)))
            worth = np.zeros(CLASSES)
            worth[used] = np.maximum(price, 0)
            value, pattern = _best_pattern(worth)
            if value <= 1 + 1e-7:
                break
            column = np.where(price > 0, pattern[used], 0).astype(float)
            times, change = np.linalg.solve(basis, demand[used]), np.linalg.solve(basis, column)
            ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
            basis[:, int(np.argmin(ratio))] = column
        for column, times in zip(basis.T, np.linalg.solve(basis, demand[used]), strict=True):
            pattern = np.zeros(CLASSES, np.int64)
            pattern[used] = np.round(column)
            times = max(0, min(int(times + 1e-6), int((rest[pattern > 0] // pattern[pattern > 0]).min())))
            if times:
                found.append((pattern, times))
                rest -= times * pattern
    while rest.any():  # what rounding down left: the longest that fits, again and again
        pattern, room = np.zeros(CLASSES, np.int64), CLASSES
        for size in range(CLASSES, 0, -1):
            pattern[size - 1] = min(rest[size - 1], room // size)
            room -= pattern[size - 1] * size
        times = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        found.append((pattern, times))
        rest -= times * pattern
    return found


def pack(docs: DataFrame, ranks: str, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most 2048, with little padding.

    ``ranks`` is the path of the byte-pair vocabulary's rank file, beside which
    lies its full ``.json`` file; every executor must be able to read both.  Returns one row per piece: ``doc_id``, ``start`` (tokens of
    its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence.  Null and empty texts are
    the end id alone.  Repeated rows are packed as often as they occur; ids may
    be null; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = texts.mapInArrow(_cut(ranks), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = stored(pieces.withColumn("class", F.ceil(F.col("length") * CLASSES / LENGTH).cast("int")), "pieces")
    demand = np.zeros(CLASSES, np.int64)
    for row in pieces.groupBy("class").count().collect():  # one row per length class
        demand[row["class"] - 1] = row["count"]
    slots, ranked, sequence = [], np.zeros(CLASSES, np.int64), 0
    for pattern, times in patterns(demand):
        for c in np.flatnonzero(pattern):
            each = int(pattern[c])
            slots.append((int(c) + 1, int(ranked[c]), int(ranked[c]) + each * times, each, sequence))
            ranked[c] += each * times
        sequence += times
    table = spark.createDataFrame(slots, "class int, low long, high long, each long, first long")

    placed = running_sum(pieces, int(demand.sum()), "class", F.lit(1), ["doc_id", "start", "ids_crc32"], seed, "place")
    placed = placed.join(F.broadcast(table), "class").where("place >= low and place < high")
    placed = placed.withColumn("sequence_id", F.expr("first + (place - low) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"))


def document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed; ``tokenizers`` is the folder of vocabularies (default: ``TOKENIZER_DIR``)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/byte_bpe_50k.tiktoken")
