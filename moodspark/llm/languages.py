"""Language of documents by Bayesian fusion of text, markup and address evidence.

The text speaks through byte trigrams, the markup through its declared
language, and the address through priors: shares of languages per host,
smoothed towards those of its suffix, which are smoothed towards those of all
documents.  The shares are grouped sums of what the texts alone suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.store import stored
from moodspark.llm.words import array_slices, byte_view

#: Documents per declared language to learn from.
SAMPLE = 2_000
#: Trigrams are counted in this many hashed bins.
BINS = 1 << 15
#: Neighbouring trigrams repeat each other's evidence: a text counts as this many independent ones at most.
INDEPENDENT = 200.0
#: Chance that a declared language is right.
DECLARED = 0.9
#: Documents that a suffix's or all documents' shares weigh in a host's, and chance of text in no known language.
STRENGTH, UNKNOWN = 20.0, 1e-12
#: The name for text in no known language.
NONE = "und"

#: Letters A-Z in lower case; digits, signs and controls, which belong to no language, as spaces.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)


@dataclass(frozen=True)
class Profiles:
    """Known languages and the log chance of every trigram bin in each, ``NONE`` last."""

    names: list[str]
    chances: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every byte trigram that holds letters, and the text it belongs to."""
    data, offsets = byte_view(texts)
    low = _LETTERS[data]
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = (owner[:-2] == owner[2:]) & (code != 0x202020)
    bins = (code * np.uint32(2654435761)) >> np.uint32(17)
    return bins[inside].astype(np.int64), owner[:-2][inside]


def language_code(declared: Column) -> Column:
    """The primary language of a declared value, such as ``en`` for ``en-US`` or ``EN``; null where it has none."""
    code = F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(code != "", code)


def learn_profiles(docs: DataFrame, text: str, declared: str) -> Profiles:
    """Trigram profiles of all declared languages, from about ``SAMPLE`` documents of each.

    Codes have two or three letters, so their number does not grow with the documents.
    """
    known = docs.select(language_code(F.col(declared)).alias("name"), F.col(text).alias("text")).dropna()
    share = {r["name"]: min(1.0, SAMPLE / r["count"]) for r in known.groupBy("name").count().collect()}
    if not share:
        return Profiles([NONE], np.full((BINS, 1), -np.log(BINS)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in set(batch.column("name").to_pylist()):
                own = batch.filter(pa.compute.equal(batch.column("name"), name))
                for part in array_slices(own.column("text")):
                    totals[name] = totals.get(name, 0) + np.bincount(_trigrams(part)[0], minlength=BINS)
        for name, total in totals.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(bins), pa.string()), pa.array(bins), pa.array(total[bins])], ["name", "bin", "n"])

    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("name")] * 1_000_000)
    order = sorted(share)
    counts = np.full((BINS, len(order) + 1), 0.05)
    found = sample.mapInArrow(count, "name string, bin long, n long").groupBy("name", "bin").agg(F.sum("n").alias("n")).toArrow()
    counts[found["bin"].to_numpy(), np.searchsorted(order, found["name"].to_numpy())] += found["n"].to_numpy()
    counts[:, -1] = 1  # no language: every trigram is as likely
    return Profiles([*order, NONE], np.log(counts / counts.sum(axis=0)))


def text_evidence(text: Column, profiles: Profiles) -> Column:
    """Log likelihood of the whole text in each language, as an array; all zero for texts under three bytes."""
    chances = profiles.chances

    @F.arrow_udf("array<double>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for part in array_slices(texts):
            bins, owner = _trigrams(part)
            count = np.bincount(owner, minlength=len(part))
            sums = np.column_stack([np.bincount(owner, chances[bins, k], len(part)) for k in range(chances.shape[1])])
            sums *= np.minimum(1, INDEPENDENT / np.maximum(count, 1))[:, None]
            rows.append(sums - sums.max(axis=1, keepdims=True))
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, chances.shape[1]), pa.int32()), pa.array(flat))

    return weigh(text)


def _normal(logs: Column) -> Column:
    """Log weights to chances that sum to one."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source", suffix: Column | None = None, prefix: str = "language") -> DataFrame:
    """``docs`` with ``<prefix>`` and ``<prefix>_chance``: the most likely language and its chance.

    ``declared`` is the language that the markup states, of which the primary
    code counts (``en`` for ``en-US``), ``host`` the address's host and
    ``suffix`` its last part (default: what follows the host's last dot).  Each
    may be null, which gives no evidence.  Texts under three bytes are judged
    by the rest; text in no known language is ``und``.  All columns and rows
    are kept, repeated ones too.
    """
    profiles = learn_profiles(docs, text, declared)
    names = profiles.names
    size = len(names)
    suffix = F.regexp_extract(F.col(host), r"\.([^.]+)$", 1) if suffix is None else suffix
    even = F.array(*[F.lit(float(np.log(UNKNOWN if n == NONE else 1.0))) for n in names])

    # grouped sums of what the texts alone suggest, per host, suffix and overall
    alone = docs.select(F.col(host).alias("_host"), F.coalesce(suffix, F.lit("")).alias("_suffix"), text_evidence(F.col(text), profiles).alias("_text"))
    alone = alone.select("_host", "_suffix", _normal(F.zip_with("_text", even, lambda a, b: a + b)).alias("p"))
    sums = [F.sum(F.col("p")[k]).alias(f"s{k}") for k in range(size)]
    hosts = stored(alone.groupBy("_host", "_suffix").agg(*sums), "hosts")
    totals = [F.sum(f"s{k}").alias(f"s{k}") for k in range(size)]
    every = np.array(hosts.agg(*totals).first(), dtype=object)
    every = np.array([x or 0.0 for x in every], float) + 0.5
    every /= every.sum()

    def smoothed(own: list[Column], towards: list[Column]) -> list[Column]:
        total = sum(own[1:], own[0]) + STRENGTH
        return [(a + b * STRENGTH) / total for a, b in zip(own, towards, strict=True)]

    suffixes = hosts.groupBy("_suffix").agg(*totals)
    suffixes = suffixes.select("_suffix", *[c.alias(f"t{k}") for k, c in enumerate(smoothed([F.col(f"s{k}") for k in range(size)], [F.lit(float(x)) for x in every]))])
    prior = smoothed([F.col(f"s{k}") for k in range(size)], [F.col(f"t{k}") for k in range(size)])
    priors = hosts.join(suffixes, "_suffix").where("_host is not null").select("_host", F.array(*[F.log(c) for c in prior]).alias("_prior"))

    state = F.array(*[F.lit(n) for n in names])
    wrong = float(np.log((1 - DECLARED) / max(size - 1, 1)))
    code = language_code(F.col(declared))
    said = F.when(F.array_contains(state, code), F.transform(state, lambda n: F.when(n == code, float(np.log(DECLARED))).otherwise(wrong)))
    nothing = F.array_repeat(F.lit(0.0), size)
    overall = F.array(*[F.lit(float(np.log(x))) for x in every])
    known = docs.join(priors, F.col(host) == F.col("_host"), "left").withColumn("_text", text_evidence(F.col(text), profiles))
    logs = F.zip_with("_text", F.coalesce(said, nothing), lambda a, b: a + b)
    logs = F.zip_with(logs, F.coalesce("_prior", overall), lambda a, b: a + b)
    judged = known.withColumn("_p", _normal(logs))
    best = F.array_max("_p")
    found = F.element_at(state, F.array_position("_p", best).cast("int"))
    return judged.select(*[F.col(f"`{c}`") for c in docs.columns], found.alias(prefix), best.alias(f"{prefix}_chance"))
