"""Token counts of whole texts, with each distinct pre-token segmented once.

A text falls into pre-tokens that no vocabulary piece spans, so its count is
the sum of theirs.  A bounded table of common pre-tokens is segmented first
and joined to each document's frequencies by broadcast.  The other pre-tokens
are shuffled with their frequencies, so equal ones meet and are segmented
once.  Token ids are never kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.words import slices

#: The common pre-tokens are the most frequent of about this many documents; they only choose the join.
SAMPLE_DOCUMENTS, COMMON = 20_000, 200_000
#: A row's token count above which it is over the limit.
LIMIT = 4096

_SPACE = "▁"  # how the library writes a space


@cache
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@cache
def _pattern(path: str) -> re.Pattern:
    """Pre-tokens of a text with a space put before it: spaces, or a line feed, and what follows up to the next.

    It holds for vocabularies in which a space only begins a piece and a line
    feed stands alone; anything else is refused.
    """
    model = _model(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{_SPACE}]{_SPACE}", p) or ("\n" in p and p != "\n") for p in pieces) or model.encode("a  b") == model.encode("a b"):
        raise ValueError("this vocabulary has pieces that span words")
    return re.compile("(?: +|\n)[^ \n]*")


def _pre_tokens(path: str, text: str) -> list[str]:
    return _pattern(path).findall(" " + text.replace(_SPACE, " ")) if text else []


def _segment(path: str, pre_tokens: list[str]) -> list[int]:
    """How many pieces each pre-token has.  The library puts a space before a text itself."""
    model = _model(path)
    led = [p[0] == " " for p in pre_tokens]
    counts = [len(x) for x in model.encode([p[1:] if s else p for p, s in zip(pre_tokens, led, strict=True)], num_threads=1)]
    # a lone space is one piece; before a line feed the library's own space is a piece too many
    return [(n or 1) if s else n - 1 for n, s in zip(counts, led, strict=True)]


def _frequencies(path: str, common):
    """Documents to rows of (document, pre-token, frequency); common pre-tokens are already summed in ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in batches:
            for part in slices(batch, "text"):
                at, tokens, words, times = [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    pre_tokens = _pre_tokens(path, text or "")
                    counts = [known.get(p, 0) for p in pre_tokens]
                    rare = Counter(p for p, n in zip(pre_tokens, counts, strict=True) if not n)
                    at += [i] * (len(rare) + 1)
                    tokens += [sum(counts)] + [0] * len(rare)
                    words += [None, *rare]
                    times += [1, *rare.values()]
                rows = part.drop_columns(["text"]).take(pa.array(at, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(tokens, pa.int64()), pa.array(words, pa.string()), pa.array(times, pa.int64())], [*rows.schema.names, "tokens", "word", "times"])

    return count


def _rare(path: str):
    """Segments each distinct pre-token of a partition once and sums over its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pieces = None, 0
        for batch in batches:  # sorted by pre-token
            coded = batch.column("word").dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            counts = _segment(path, distinct) if distinct != [last] else [pieces]
            if distinct:
                last, pieces = distinct[-1], counts[-1]
            each = np.array([*counts, 0], np.int64)[coded.indices.fill_null(len(distinct)).to_numpy()]
            tokens = batch.column("tokens").to_numpy() + each * batch.column("times").to_numpy()
            # the rows that stand for documents have no pre-token
            copies = batch.column("word").is_null().cast(pa.int64())
            kept = batch.select(["doc_id", "text_key", "n_bytes"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(tokens), copies], [*kept.schema.names, "tokens", "copies"])

    return count


def token_counts(docs: DataFrame, model: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``model`` is the path of a SentencePiece file that every executor can read.
    Counts equal the library's for the whole text, without added tokens.  Null
    texts count as empty.  Repeated rows are each returned; ids may be null.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, rows.count()))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Counter()
                for t in part.column("text").to_pylist():
                    found.update(_pre_tokens(model, t))
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    seen = rows.select("text").sample(share, seed=5).mapInArrow(words, "word string, n long")
    top = seen.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(COMMON)
    listed = [r.word for r in top.select("word").collect()]
    common = spark.sparkContext.broadcast(dict(zip(listed, _segment(model, listed), strict=True)))

    keyed = rows.withColumns({"text_key": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("long")})
    kept = "doc_id long, text_key long, n_bytes long, tokens long"
    spread = keyed.mapInArrow(_frequencies(model, common), f"{kept}, word string, times long")
    place = F.when(F.col("word").isNotNull(), F.xxhash64("word")).otherwise(F.xxhash64("doc_id", "text_key"))
    met = spread.withColumn("place", place).repartition("place").drop("place").sortWithinPartitions("word")
    summed = met.mapInArrow(_rare(model), f"{kept}, copies long").groupBy("doc_id", "text_key", "n_bytes")
    summed = summed.agg(F.sum("tokens").alias("tokens"), F.sum("copies").alias("copies"))
    # equal rows were summed together: share the sum among them
    each = summed.withColumn("n_tokens", F.expr("tokens div copies"))
    each = each.select("doc_id", "n_bytes", "n_tokens", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("one"))
    return each.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is the folder of vocabularies (default: ``TOKENIZER_DIR``)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
