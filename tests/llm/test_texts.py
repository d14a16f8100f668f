"""Counts, mixing, packing, scores, languages and addresses, on small invented rows."""

import os
import zlib
from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa

from corpus_pipeline import mixed_sources, one_of_each
from moodspark.llm.addresses import address_keys, entry_depths, filter_addresses
from moodspark.llm.languages import _trigrams, identify, learn_profiles
from moodspark.llm.mixing import mix
from moodspark.llm.packing import CLASSES, pack, patterns
from moodspark.llm.quality import features, learn, quality_score
from moodspark.llm.token_counts import token_counts
from moodspark.llm.toxicity import learn as learn_toxicity
from moodspark.llm.toxicity import marginals, toxicity, word_features
from pyspark.sql import functions as F

TEXTS = ["", None, " ", "\n", "  two  spaces\n\n after ", "a▁b\t<s> ① <|endoftext|> x", "word " * 3000, "é" * 5000, "Don't stop: 12,5%!", "Don't stop: 12,5%!"]
SCHEMA = "doc_id long, text string, source string, n_tokens string"


def documents(spark):
    rows = [(i, t, ["b", "a", None][i % 3], "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "a", None)], SCHEMA)


def test_token_counts_equal_the_library(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = token_counts(documents(spark), path).collect()
    expected = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in [*enumerate(TEXTS), (4, TEXTS[4]), (None, "no id")]]
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in found)


def test_packing_round_trip(spark, tokenizers):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    pieces = pack(documents(spark), os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = sorted({(p.start, p.length, p.ids_crc32, p.doc_tokens) for p in own[i]})
        assert parts == [(s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes()), len(ids)) for s in range(0, len(ids), 2048)]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_patterns_use_exactly_the_demand():
    demand = np.random.default_rng(3).integers(0, 500, CLASSES)
    found = patterns(demand)
    sizes = np.arange(1, CLASSES + 1)
    assert (sum(p * n for p, n in found) == demand).all()
    assert all(p @ sizes <= CLASSES for p, _ in found)
    # no packing needs fewer: pieces over half a sequence stand apart, and smaller ones only use what they leave
    needed = 0
    for least in range(1, CLASSES // 2 + 1):
        alone, large = demand[sizes > CLASSES - least].sum(), (sizes > CLASSES // 2) & (sizes <= CLASSES - least)
        small = (sizes >= least) & (sizes <= CLASSES // 2)
        room = CLASSES * demand[large].sum() - demand[large] @ sizes[large]
        needed = max(needed, alone + demand[large].sum() + max(0, -(-(demand[small] @ sizes[small] - room) // CLASSES)))
    assert needed <= sum(n for _, n in found) <= 1.002 * needed + 1


def test_mix_reaches_its_targets(spark):
    random = np.random.default_rng(1)
    rows = [(i, "w " * int(random.integers(0, 200)), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(700)]
    found = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == sorted(tuple(r) for r in mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect())
    words = {i: len(t.split()) for i, t, _, _ in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r["size"] == words[r.doc_id] and 0 <= r.taken <= 3 * r["size"]
        source = rows[r.doc_id][2]
        size[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
    # weights 5, 2, 1 and again 5; what a source can't take three times goes to the others
    expected, open_, rest = {}, dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), sum(size.values())
    while over := [s for s in open_ if rest * open_[s] / sum(open_.values()) > 3 * size[s]]:
        for s in over:
            expected[s] = 3 * size[s]
        rest -= sum(expected[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    expected |= {s: rest * w / sum(open_.values()) for s, w in open_.items()}
    for s in size:
        assert abs(target[s] - expected[s]) < 1e-6 * expected[s]
        assert abs(taken[s] - target[s]) <= 200


def test_long_documents_are_mixed_in_proportion(spark):
    """Every document spans several shards, of which the mix takes 1.9, 0.75 and 0.375 times the words."""
    docs = spark.range(120).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 200000)").alias("text"), F.expr("array('a', 'b', 'c')[id % 3]").alias("source"))
    found = {r.source: r["count"] for r in mixed_sources(spark, docs, "").groupBy("source").count().collect()}
    assert all(abs(found.get(s, 0) - 40 * share) <= 10 for s, share in (("a", 1.875), ("b", 0.75), ("c", 0.375)))


def test_documents_without_an_id_are_mixed(spark):
    rows = [(i, f"{word} " * 640, "a") for i, word in ((None, "one"), (None, "two"), (1, "three"), (1, "four"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.text for r in mixed_sources(spark, docs, "").collect()) == sorted(r[1] for r in rows)


def test_one_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    near, other = " ".join(words), " ".join(reversed(words))
    rows = [(3, near), (7, near + " end"), (7, other), (1, "one and the same row"), (1, "one and the same row"), (None, "no id here"), (None, "no id here"), (None, "another without id"), (3, "third text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in one_of_each(spark, docs, "").collect()]
    alike = {(3, near), (7, near + " end")}
    assert len(alike & set(kept)) == 1
    assert sorted(set(kept) - alike, key=str) == sorted({r for r in rows} - alike, key=str) and len(kept) == len(set(kept))
    assert one_of_each(spark, docs.limit(0), "").count() == 0


def test_very_long_words_and_blanks(spark, tokenizers):
    from tokenizers import Tokenizer

    assert word_features("-" * 500_000 + "Ab1c" + "-" * 500_000 + "d" + "." * 9)[1:] == ["ab1c-", "ab1c--", "ab1c---"]
    assert word_features("-" * 1_000_000) == []
    texts = ["a" + " " * 1_500_000 + "b", "\n" * 1_500_000]
    vocabulary = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    found = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        ids = np.array([*vocabulary.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for r in (r for r in found if r.doc_id == i):
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


def test_marginals_equal_enumeration():
    random = np.random.default_rng(4)
    emission, first, step = random.normal(size=9), random.normal(size=2), random.normal(size=(2, 2))
    got = marginals(emission, np.array([0, 5]), first, step)
    for a, b in ((0, 5), (5, 9)):
        total, one = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a)):
            y = [(code >> k) & 1 for k in range(b - a)]
            weight = np.exp(first[y[0]] + sum(step[p, q] for p, q in zip(y, y[1:])) + sum(e for e, on in zip(emission[a:b], y) if on))
            total += weight
            one += weight * np.array(y)
        assert np.allclose(got[a:b], one / total)


def labelled(spark, bad, seed, mark):
    random = np.random.default_rng(seed)
    rows = []
    for i in range(300):
        words = ["".join(random.choice(list("abcdefghijklmnopqrstuvw"), 5)) for _ in range(40)]
        label = int(i % 3 == 0)
        if label == bad:
            words = mark(words, random)
        rows.append((i, " ".join(words), label))
    return spark.createDataFrame(rows, "id long, text string, label int")


def test_toxic_words_are_found_on_unseen_texts(spark):
    def insult(words, random):  # made-up insults: one stem with changing ends
        for at in random.integers(40, size=3):
            words[at] = "zzork" + random.choice(list("aeiou"))
        return words

    field = learn_toxicity(labelled(spark, 1, 1, insult))
    tests = spark.createDataFrame([("some ZZORKY!! word", 1), ("abcde fghab", 0), ("", 0), (None, 0), ("  ", 0)], "text string, toxic int")
    for r in tests.select("*", toxicity(F.col("text"), field).alias("x")).collect():
        assert (r.x.score >= 0.5) == bool(r.toxic)
        assert [r.text[s.start : s.end] for s in r.x.spans] == (["ZZORKY!!"] if r.toxic else [])


def test_quality_on_unseen_texts(spark):
    ranking = learn(labelled(spark, 0, 1, lambda words, _: [w + "$$$" for w in words]), bad_share=0.66)
    unseen = labelled(spark, 0, 9, lambda words, _: [w + "&&&" for w in words])
    found = unseen.select("label", quality_score(F.col("text"), ranking).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.95
    odd = spark.createDataFrame([("",), (None,), ("x" * 100_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in odd.select(quality_score(F.col("text"), ranking).alias("score")).collect())
    import pyarrow as pa

    assert features(pa.array([""])).shape == features(pa.array([None], pa.string())).shape


def test_languages_fuse_text_markup_and_address(spark):
    english, german = "the house and the garden with that tree ", "das haus und der garten mit dem baum "
    rows = [(i, (english, german)[i % 2] * 3, ("en", "de")[i % 2], ("a.example.com", "b.example.de")[i % 2]) for i in range(200)]
    rows += [(900, german, "en", "a.example.com"), (901, "", "de", "b.example.de"), (902, None, None, "b.example.de"), (903, german, None, None), (904, "中文字符" * 100, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in identify(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == ("en", "de")[i % 2] for i in range(200))
    assert [found[i].language for i in (900, 901, 902, 903, 904)] == ["de", "de", "de", "de", "und"]


def test_every_declared_language_has_a_profile(spark):
    """250 made-up languages of a few words each; declared variants count as their language."""
    codes = [a + b + "x" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghij"][:250]
    random = np.random.default_rng(1)
    words = {c: ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(5)] for c in codes}
    docs = [(" ".join(words[c] * 8), form) for c in codes for form in (c, f"{c.upper()}-Latn", f" {c}_x")]
    profiles = learn_profiles(spark.createDataFrame([*docs, ("no code", "12"), ("none", None)], "text string, lang string"), "text", "lang")
    assert profiles.names == [*codes, "und"]
    bins = _trigrams(pa.array([" ".join(words["cdx"])]))[0]
    assert profiles.names[profiles.chances[bins].sum(axis=0).argmax()] == "cdx"


def test_addresses_follow_the_entries_of_their_time(spark):
    def at(day):
        return datetime(2024, 1, day)

    entries = spark.createDataFrame(
        [("bad.example", "ads", "block", True, at(5)), ("bad.example", "ads", "block", False, at(10)), ("BAD.example", "ads", "block", True, at(20)),
         ("bad.example/fine", "ads", "allow", True, at(1)), (None, "ads", "block", True, at(1)), ("x.example", "ads", "block", True, None)],
        "entry string, list string, action string, listed boolean, changed_at timestamp",
    )
    cases = [("http://WWW.bad.example/x?y", 4, False), ("http://www.bad.example/x", 5, True), ("http://u@bad.example:80", 9, True), ("http://bad.example", 10, False),
             ("https://bad.example./a", 21, True), ("http://bad.example/fine/too", 6, False), ("http://notbad.example/", 6, False), ("http://x.example", 6, False), ("junk", 6, False), (None, 6, False)]
    rows = [(url, at(day), expected) for url, day, expected in cases] + [(cases[1][0], at(5), True), (cases[1][0], None, False)]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, entry boolean")
    found = filter_addresses(captures, entries).collect()
    assert len(found) == len(rows) and all(r.blocked == r.entry for r in found)
    assert filter_addresses(captures, entries.limit(0)).where("blocked").count() == 0


def test_addresses_match_entries_of_any_depth(spark):
    deep, hosts = "/".join(f"f{i}" for i in range(20)), ".".join(f"h{i}" for i in range(20))
    moment = datetime(2024, 1, 1)
    entries = spark.createDataFrame([(f"a.com/{deep}", "l", "block", moment), (hosts, "l", "block", moment)], "entry string, list string, action string, changed_at timestamp")
    entries = entries.withColumn("listed", F.lit(True))
    urls = [(f"http://a.com/{deep}/x", True), (f"http://a.com/{deep[:-4]}", False), (f"http://www.{hosts}/", True), ("http://a.com", False)]
    captures = spark.createDataFrame([(u, moment, b) for u, b in urls], "url string, fetched_at timestamp, expected boolean")
    assert all(r.blocked == r.expected for r in filter_addresses(captures, entries).collect())
    assert entry_depths(entries) == ([20], [20])
    assert all(r[0] in ([], [f"a.com/{deep}"], [hosts]) for r in captures.select(address_keys(F.col("url"), [20], [20])).collect())


def test_quality_learns_from_every_labelled_document(spark):
    from moodspark.llm.quality import _pairs

    known = spark.range(12_000).select("id", (F.col("id") < 11_000).cast("int").alias("label"), F.array(F.col("id").cast("double")).alias("x"))
    pairs = known.withColumn("x", F.when(F.col("label") == 1, F.array(F.col("id") * 1e5)).otherwise(F.col("x")))
    # A good document adds its id times 100,000 to a pair, a bad one takes its id off.
    found = _pairs(pairs, 11_000, 1_000).select(F.ceil(F.col("d")[0] / 1e5).alias("good"), F.col("d")[0].alias("d"))
    ids = found.agg(F.count_distinct("good"), F.count_distinct(F.col("good") * 1e5 - F.col("d")), F.count("*")).first()
    assert tuple(ids) == (11_000, 1_000, 44_000)


def test_empty_tables(spark, tokenizers):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert token_counts(empty, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0
    assert pack(empty, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).count() == 0
    assert mix(empty).count() == 0
    assert identify(empty).count() == 0
    nothing = spark.createDataFrame([], "id long, text string, label int")
    assert empty.select(quality_score(F.col("text"), learn(nothing, 0.0)), toxicity(F.col("text"), learn_toxicity(nothing))).count() == 0
