"""Encoding, repeated words and moved middles, against the library or plain Python, on invented rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from moodspark.llm.infill import infill, restored
from moodspark.llm.pieces import decoded, encode
from moodspark.llm.repeats import find_runs, most_repeated, periodic_runs
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, ids string, runs string, output string"
ODD = [None, "", " ", "\n\t", "a", "  two  spaces\n\n after ", "a▁b\t<s> ① x​", "é 日本語 𝒳 " * 40, "-" * 5000, "say it " * 3000, "keep <S> as it is", "no end  ", "no end  "]


def rows(spark, texts):
    values = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*values, (None, "no id at all", "clash", None, None), *values[-1:]], SCHEMA)


def invented(seed, letters, n):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(n)]



def test_ids_and_texts_equal_the_library(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [*ODD, *invented(1, "aeiou nrst", 300), *invented(2, "  \n\tab▁日é𝒳0", 300), "thequickbrownfox" * 500, "a" + " " * 3000 + "b"]
    docs = rows(spark, texts)
    found = encode(docs, path).withColumn("text", decoded(F.col("ids"), path)).collect()
    ids = {str(r.doc_id): model.encode(r.text or "", add_bos=True, add_eos=True) for r in docs.collect()}
    assert len(found) == len(texts) + 2
    assert all(r.ids == ids[str(r.doc_id)] and r.text == model.decode(r.ids) for r in found)
    assert encode(docs.limit(0), path).count() == 0


def test_any_ids_decode_as_in_the_library(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(4)
    lists = [[rng.randrange(32_000 if rng.random() < 0.6 else 262) for _ in range(rng.randrange(9))] for _ in range(1000)]
    found = spark.createDataFrame([(x,) for x in lists], "ids array<int>").withColumn("text", decoded(F.col("ids"), path)).collect()
    assert [r.text for r in found] == [model.decode(r.ids) for r in found]


def all_runs(words):
    """Every maximal run, from comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at) + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def repetitive(rng, size):
    words = []
    while len(words) < size:
        kinds = rng.choice([2, 3, 50])
        part = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 12, 17, 31, 33]))]
        part = part * rng.choice([1, 1, 5]) + [99]
        words += (part * 9)[: rng.randrange(len(part) * 8)] if rng.random() < 0.5 else part
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for size in [10, 60, 300] * 300:
        words = repetitive(rng, size)
        assert list(map(tuple, find_runs(np.array(words)).tolist())) == all_runs(words)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [*ODD, *(" ".join(map(str, repetitive(rng, n))) for n in [20, 200, 2000, 6000])]
    docs = rows(spark, texts)
    found = periodic_runs(docs).withColumn("top", most_repeated(F.col("runs"))).collect()
    text_of = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == len(texts) + 2
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", text_of[r.doc_id] or "")
        runs = all_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        assert (tuple(r.top) if r.top else None) == min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_moved_middles(spark, percent):
    texts = [*ODD, *invented(7, "ab é𝒳\n ", 400), "long text " * 20_000]
    docs = rows(spark, texts)
    found = infill(docs, percent=percent).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    text_of = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == len(texts) + 2
    for r in found:
        text = text_of[r.doc_id]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
        expected = ("plain", None, None, text)
        if text and "<S>" not in text and h[2] % 100 < percent:
            spm = h[3] % 100 < 80
            parts = f"<S>{suffix}<P>{prefix}" if spm else f"<P>{prefix}<S>{suffix}"
            expected = ("spm" if spm else "psm", len(prefix), len(middle), f"{parts}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *expected)
        assert r.back == text
    assert infill(docs.limit(0)).count() == 0
