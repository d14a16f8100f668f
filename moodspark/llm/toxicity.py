"""Toxic spans by a linear-chain conditional random field over the words of a text.

Documents are labelled, words are not, so word labels are drawn from them: word
features that occur in many different toxic documents and hardly in others mark
the toxic words of toxic documents.  The field is trained
on stretches of such labelled words.  Forward-backward marginals over whole
texts then give each word's chance of being toxic, which a calibration turns
into a document score.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.store import stored
from moodspark.llm.training import labelled_sample, learning_rows, logistic
from moodspark.llm.words import array_slices, shingle_sets

#: Labelled documents per class to learn from, and words in a stretch that the field is trained on.
SAMPLE, STRETCH = 2_500, 32
#: A feature marks toxic words when this share of its documents is toxic, and they are this share of all toxic ones and this many.
PRECISION, SPREAD, LEAST = 0.98, 0.01, 4
#: Word weights that are kept for reuse in a task.
REMEMBERED = 500_000

_LETTER = re.compile(r"[^\W\d_]")


def word_features(word: str) -> list[str]:
    """The word in lower case without punctuation around it and its first 4 to 6 letters."""
    first, last = _LETTER.search(word), _LETTER.search(word[::-1])  # two scans, however long the word
    core = word[first.start() : len(word) - last.start()].lower() if first else ""
    return [core, *(core[:n] + "-" for n in (4, 5, 6) if len(core) > n)] if core else []


def marking_features(sample: DataFrame) -> set[str]:
    """Features that occur in many different toxic documents of ``sample`` and hardly in others.

    Near copies, which share the three least hashes of their word shingles, count once.
    """

    def describe(batches):
        for batch in batches:
            found = [sorted({f for w in set(t.split()) for f in word_features(w)}) for t in batch.column("text").to_pylist()]
            keys = [s[:3].tobytes() for part in array_slices(batch.column("text")) for s in shingle_sets(part)]
            columns = [batch.column("id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "copy_key", "found"])

    described = sample.mapInArrow(describe, "id long, label int, copy_key binary, found array<string>")
    distinct = described.groupBy("label", "copy_key").agg(F.min(F.struct("id", "found")).alias("x"))
    distinct = stored(distinct.select("label", "x.found"), "word-features")
    number = {r.label: r["count"] for r in distinct.groupBy("label").count().collect()}
    toxic, clean = number.get(1, 0), number.get(0, 0)
    counts = distinct.select("label", F.explode("found").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if(F.col("label") == 1).alias("n"), F.count_if(F.col("label") == 0).alias("elsewhere"))
    expected = F.col("elsewhere") * (toxic / max(clean, 1))
    marks = counts.where((F.col("n") >= max(LEAST, SPREAD * toxic)) & (F.col("n") >= PRECISION * (F.col("n") + expected)))
    return {r.feature for r in marks.select("feature").collect()}  # at most each toxic document's features / (SPREAD * toxic)


@dataclass(frozen=True)
class Field:
    """Feature weights of the toxic state, its bias, and log potentials of the first state and of steps between states."""

    weights: dict[str, float]
    bias: float
    first: np.ndarray
    step: np.ndarray
    calibration: np.ndarray


def _passes(matrices: np.ndarray) -> np.ndarray:
    """Running products (1, 1) M1 M2 ... as normalized row vectors, for every position.

    The chain is cut into pieces that are multiplied side by side, so a long
    chain takes about the square root of its length in array steps.
    """
    n = len(matrices)
    long = max(1, int(n**0.5))
    wide = -(-n // long)
    padded = np.concatenate([matrices, np.broadcast_to(np.eye(2), (long * wide - n, 2, 2))])
    steps = np.ascontiguousarray(padded.reshape(wide, long, 2, 2).transpose(1, 2, 3, 0))  # position, from, to, piece

    def walk(start: np.ndarray) -> Iterator[np.ndarray]:  # start: rows, state, piece
        for m in steps:
            start = start[:, :1] * m[0] + start[:, 1:] * m[1]
            start = start / start.sum(axis=(0, 1))
            yield start

    for whole in walk(np.repeat(np.eye(2)[:, :, None], wide, axis=2)):
        pass
    begin = np.empty((1, 2, wide))
    at = np.full(2, 0.5)
    for k in range(wide):
        begin[0, :, k] = at
        at = at @ whole[:, :, k]
        at = at / at.sum()
    return np.stack([v[0] for v in walk(begin)]).transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(emission: np.ndarray, starts: np.ndarray, first: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Each word's chance of the toxic state; ``starts`` are the positions where a new text begins."""
    if not len(emission):
        return emission
    matrices = np.broadcast_to(np.exp(step), (len(emission), 2, 2)).copy()
    matrices[starts] = np.exp(first)  # the same for either previous state: texts don't touch each other
    matrices[:, :, 1] *= np.exp(np.clip(emission, -30, 30))[:, None]
    forward = _passes(matrices)
    backward = np.full_like(forward, 0.5)
    backward[:-1] = _passes(matrices[:0:-1].transpose(0, 2, 1))[::-1]
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def train(stretches: list[list[str]], labels: list[list[int]], rounds: int = 120) -> Field:
    """Fit the field by gradient steps on the likelihood of the labelled stretches."""
    names: dict[str, int] = {}
    word, feature, position = array("i"), array("i"), 0
    for stretch in stretches:
        for w in stretch:
            for f in word_features(w):
                word.append(position)
                feature.append(names.setdefault(f, len(names)))
            position += 1
    word, feature = np.frombuffer(word, np.int32), np.frombuffer(feature, np.int32)
    y = np.concatenate([np.array(x, float) for x in labels])
    starts = np.r_[0, np.cumsum([len(x) for x in labels])[:-1]]
    inner = np.setdiff1d(np.arange(1, len(y)), starts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[inner - 1].astype(int), y[inner].astype(int)), 1)
    # the steps between states start at, and stay near, their observed rates
    step = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
    first = np.log(np.array([(y[starts] == 0).sum() + 1, (y[starts] == 1).sum() + 1]) / (len(starts) + 2))
    weights, bias = np.zeros(len(names)), 0.0
    size, size_bias = np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):
        emission = np.bincount(word, weights[feature], len(y)) + bias
        error = y - marginals(emission, starts, first, step)
        slope = np.bincount(feature, error[word], len(names)) - 0.05 * weights
        size, size_bias = size + slope**2, size_bias + error.sum() ** 2
        weights = weights + slope / np.sqrt(size)
        bias += error.sum() / size_bias**0.5
    kept = {name: float(weights[i]) for name, i in names.items() if abs(weights[i]) > 0.05}
    return Field(kept, float(bias), first, step, np.array([0.0, 1.0, 0.0]))


class _Emissions(dict):
    """Weights of words, computed once for each distinct word of a task."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def __missing__(self, word: str) -> float:
        value = self.field.bias + sum(self.field.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def read_texts(texts: pa.Array, field: Field, emissions: _Emissions) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Per text: evidence (log odds of its most toxic word, log of the expected number of toxic words) and toxic spans."""
    plain = [t or "" for t in texts.to_pylist()]
    words = [t.split() for t in plain]
    count = np.array([len(w) for w in words], int)
    each = np.fromiter((emissions[w] for t in words for w in t), float, int(count.sum()))
    ends = np.cumsum(count)
    starts = (ends - count)[count > 0]
    chance = np.clip(marginals(each, starts, field.first, field.step), 1e-9, 1 - 1e-9)
    evidence = np.tile([np.log(1e-9), 0.0], (len(plain), 1))
    if len(starts):
        top = np.maximum.reduceat(chance, starts)
        evidence[count > 0, 0] = np.log(top / (1 - top))
        evidence[count > 0, 1] = np.log1p(np.add.reduceat(np.where(chance > 0.1, chance, 0), starts))
    spans: list[list[tuple[int, int]]] = [[] for _ in plain]
    toxic = np.flatnonzero(chance > 0.5)
    owner = np.searchsorted(ends, toxic, side="right")
    for i in np.unique(owner):
        places = [m.span() for m in re.finditer(r"\S+", plain[i])]
        spans[i] = [places[k - (ends[i] - count[i])] for k in toxic[owner == i]]
    return evidence, spans


def learn(sample: DataFrame, toxic_share: float = 0.5) -> Field:
    """Fit word labels, field and calibration on a bounded sample with ``id``, ``text`` and ``label``.

    ``toxic_share`` is the share of toxic documents where the scores will be
    used; the sample may hold more of them.
    """

    marks = marking_features(sample)

    def stretches(batches):
        """The stretch around the first toxic word of a text, and one from a seeded place."""
        for batch in batches:
            out = []
            for i, text, label in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "label")), strict=True):
                words = text.split()
                tags = [int(label == 1 and not marks.isdisjoint(word_features(w))) for w in words] if label == 1 else [0] * len(words)
                begins = [max(0, k - STRETCH // 2) for k in range(len(words)) if tags[k]][:1]
                for at in {*begins, i * 7919 % max(1, len(words) - STRETCH)}:
                    if words:
                        out.append({"id": i, "words": words[at : at + STRETCH], "tags": tags[at : at + STRETCH]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("id", pa.int64()), ("words", pa.list_(pa.string())), ("tags", pa.list_(pa.int32()))]))

    rows = sample.mapInArrow(stretches, "id long, words array<string>, tags array<int>").collect()
    rows.sort(key=lambda r: (r.id, r.words))
    if not any(any(r.tags) for r in rows):
        return Field({}, -10.0, np.log([0.5, 0.5]), np.log(np.full((2, 2), 0.5)), np.array([-2.0, 0.0, 0.0]))
    field = train([r.words for r in rows], [r.tags for r in rows])

    def weigh(batches):
        emissions = _Emissions(field)
        for batch in batches:
            found = [read_texts(part, field, emissions)[0] for part in array_slices(batch.column("text"))]
            found = np.concatenate(found) if found else np.zeros((0, 2))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["label", "top", "number"])

    x = np.array([(r.label, 1, r.top / 10, r.number) for r in sample.mapInArrow(weigh, "label int, top double, number double").collect()])
    calibration = logistic(x[:, 1:], x[:, 0])
    share, sampled = np.clip([toxic_share, x[:, 0].mean()], 1e-4, 1 - 1e-4)
    calibration[0] += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return Field(field.weights, field.bias, field.first, field.step, calibration)


def toxicity(text: Column, field: Field) -> Column:
    """``score`` (0 to 1) and ``spans`` (start and end of toxic words, in characters) of whole texts.

    Null, empty and blank texts have no words: they get the score of a text
    without any sign of toxicity, and no spans.
    """

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def read(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        emissions = _Emissions(field)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in texts:
            scores, spans = [np.zeros(0)], []
            for part in array_slices(batch):
                evidence, found = read_texts(part, field, emissions)
                x = np.column_stack([np.ones(len(part)), evidence[:, 0] / 10, evidence[:, 1]])
                scores.append(1 / (1 + np.exp(-np.clip(x @ field.calibration, -500, 500))))
                spans += [[{"start": a, "end": b} for a, b in s] for s in found]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, span)], ["score", "spans"])

    return read(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.5) and ``spans`` of every document.

    The field learns from labelled documents outside a held-out fifth.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(learning_rows("doc_id", 5, 0))
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    field = learn(labelled_sample(docs, labels, "toxic", SAMPLE), share)
    scored = docs.select("doc_id", (~learning_rows("doc_id", 5, 0)).alias("held_out"), toxicity(F.col("text"), field).alias("x"))
    return scored.select("doc_id", "held_out", "x.score", (F.col("x.score") >= 0.5).cast("int").alias("predicted"), "x.spans")
