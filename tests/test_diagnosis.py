"""Jobs that explain, compare and doubt models, and the whole way from crawl to classifier, against plain Python.

All posts, labels and predictions are made up for the tests.
"""

import gzip
import hashlib
import json
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from moodspark.operators import scoring
from moodspark.operators import training as tr
from moodspark.plans import classifier, crawl, diagnosis, evaluation, instances, labelling
from moodspark.plans.tables import SCHEMAS, lexicon, table
from moodspark.sources.crawl import crawl_posts, write_crawl_files
from moodspark.sources.formats import read_instances, read_model

LEXICON = [(":)", "pos", 1), (":(", "neg", 1)]
WORDS = "sunny rainy windy Monday friday coffee trains late early again never".split()


def put(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def crawl_of(seed, hours=("2014-07-01-12", "2015-07-01-12", "2015-07-01-13"), posts=40):
    """Posts of few texts, so that held-out ones repeat trained ones, between notices and broken lines."""
    rng, lines = random.Random(seed), []
    for hour in hours:
        for n in range(1, posts + 1):
            text = " ".join(rng.choices(WORDS[: rng.choice([2, 11])], k=4)) + " and so on" + rng.choice([" :)", " :(", ""])
            post = {"id": n, "text": text, "lang": rng.choice(["en", "en", "en", "de"]), "created_at": "x"}
            line = rng.choice([json.dumps(post)] * 9 + ["{broken", '{"delete": 1}', "", json.dumps(post) + json.dumps(post)])
            lines.append((f"feed.{hour}.gz", n, line))
    return lines


def gram_list(text):
    return [text.lower()[i : i + 4] for i in range(len(text) - 4)]


def feature(gram):
    return int(hashlib.md5(gram.encode()).hexdigest()[:8], 16) % 1_000_000


def trained(rows, epochs=3, lr=0.002, reg=0.0001, start=()):
    """Full-batch weights of ``(label, features)`` rows."""
    weights = defaultdict(float, start)
    for _ in range(epochs):
        residual, n = defaultdict(float), Counter()
        for y, features in rows:
            miss = y - 1 / (1 + math.exp(-sum(weights[f] for f in features)))
            for f in features:
                residual[f] += miss
                n[f] += 1
        for f in n:
            weights[f] += lr * (residual[f] / n[f] - 2 * reg * weights[f])
    return weights


def total(weights, features):
    return sum(weights.get(f, 0.0) for f in features)


def test_explained_weights(spark, scratch):
    texts = [("Good day to you", "1"), ("good grief, no", "0"), ("GOOD GOOD good", "1"), ("tiny", "1"), ("no label here", None)]
    lines = [json.dumps({"text": t} | ({"label": y} if y else {})) for t, y in texts] + ["broken"]
    root = put(spark, scratch, tagged_lines=[("tagged/2015-07-01-n000.txt", i, line) for i, line in enumerate(lines)])
    weights = trained([(y == "1", [feature(g) for g in gram_list(t)]) for t, y in texts])
    count = Counter(g for t, _ in texts for g in gram_list(t))
    positive = Counter(g for t, y in texts if y == "1" for g in gram_list(t))
    shared = Counter(map(feature, count))
    found = {r.gram: tuple(r)[1:] for r in diagnosis.explain_weights(spark, root).collect()}
    assert found == {g: (feature(g), pytest.approx(weights[feature(g)]), n, positive[g], shared[feature(g)] - 1) for g, n in count.items()}


def test_grams_that_share_a_feature(spark, monkeypatch):
    from moodspark.operators import feature_stats
    from pyspark.sql import functions as F

    monkeypatch.setattr(feature_stats, "hash_gram", lambda gram: F.ascii(gram))
    rows = feature_stats.gram_dictionary(spark.createDataFrame([("abcdabcex", True), ("bcdef", False)], "text string, positive boolean")).collect()
    assert {r.gram: (r.occurrences, r.positive, r.sharing) for r in rows} == {
        "abcd": (1, 1, 1), "bcda": (1, 1, 1), "cdab": (1, 1, 0), "dabc": (1, 1, 0), "abce": (1, 1, 1), "bcde": (1, 0, 1)
    }


def test_crawl_to_classifier_continues_after_a_stop(spark, scratch, monkeypatch):
    root = put(spark, scratch, crawl_lines=crawl_of(1), lexicon=LEXICON)
    examples = instances.balanced_examples(crawl_posts(table(spark, root, "crawl_lines")), lexicon(spark, root)).collect()
    weights = trained([(r.label, [feature(g) for g in gram_list(r.text)]) for r in examples if r.split == "train"])
    expected = {r.doc_id: (r.label, pytest.approx(total(weights, map(feature, gram_list(r.text))))) for r in examples if r.split == "test"}
    assert len(expected) > 5

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    out = f"{scratch}/job"
    with monkeypatch.context() as patch:
        patch.setattr(classifier, "train_gd", stop)
        with pytest.raises(RuntimeError):
            classifier.crawl_to_classifier(spark, root, out)
    with monkeypatch.context() as patch:
        patch.setattr(classifier, "balanced_examples", stop)  # labelling isn't repeated
        rows = classifier.crawl_to_classifier(spark, root, out).collect()
        patch.setattr(classifier, "train_gd", stop)
        again = classifier.crawl_to_classifier(spark, root, out).collect()
    assert {r.doc_id: (r.gold, r.score) for r in rows} == expected and sorted(again) == sorted(rows)
    assert all(r.prediction == (r.score > 0) for r in rows)
    report = json.loads(spark.read.text(f"{out}/accuracy").first().value)
    assert report["n"] == len(rows) and report["correct"] == sum(r.prediction == r.gold for r in rows)
    assert {r.line for r in spark.read.json(f"{out}/quarantine").collect()} >= {"{broken", '{"delete": 1}', ""}
    assert {r.feature: r.weight for r in read_model(spark, f"{out}/model").collect()} == pytest.approx(dict(weights))


def test_crawl_without_examples(spark, scratch):
    root = put(spark, scratch, crawl_lines=crawl_of(1, posts=2), lexicon=LEXICON)
    assert classifier.crawl_to_classifier(spark, root).count() == 0
    assert classifier.held_out_leakage(spark, root).count() == 0


def test_leakage_of_held_out_texts(spark, scratch):
    root = put(spark, scratch, crawl_lines=crawl_of(2, posts=120), lexicon=LEXICON)
    rows = instances.balanced_examples(crawl_posts(table(spark, root, "crawl_lines")), lexicon(spark, root)).collect()
    labels = defaultdict(set)
    for r in rows:
        if r.split == "train":
            labels[r.text.lower()].add(r.label)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r.split == "test":
            known = labels[r.text.lower()]
            for k, hit in enumerate((True, bool(known), 1 - r.label in known)):
                expected[r.batch[:4]][k] += hit
    found = {r.year: [r.test, r.seen, r.contradicted] for r in classifier.held_out_leakage(spark, root).collect()}
    assert found == expected and sum(x[2] for x in found.values()) > 0


def test_crawl_folder_holds_named_files(spark, scratch):
    lines = crawl_of(3)
    root = put(spark, scratch, crawl_lines=lines)
    write_crawl_files(table(spark, root, "crawl_lines"), f"{scratch}/files")
    names = {name for name, _, _ in lines}
    assert {f for f in os.listdir(f"{scratch}/files") if not f.startswith(".")} == names
    for name in names:
        with gzip.open(f"{scratch}/files/{name}", "rt", newline="\n") as f:
            assert f.read() == "".join(line + "\n" for own, _, line in lines if own == name)
    with pytest.raises(FileExistsError):
        write_crawl_files(table(spark, root, "crawl_lines"), f"{scratch}/files")
    for _ in range(2):  # a rerun replaces both outputs
        rows = crawl.ingest_crawl_folder(spark, f"{scratch}/files", f"{scratch}/posts", f"{scratch}/bad").collect()
    kept = crawl.ingest_crawl(spark, root).drop("line_no").collect()
    assert rows and sorted(rows) == sorted(kept)
    assert spark.read.json(f"{scratch}/posts").count() == len(kept)
    bad = Counter((r.file_name, r.line) for r in spark.read.json(f"{scratch}/bad").collect())
    assert bad == Counter((r.file_name, r.line) for r in crawl.quarantine_bad_lines(spark, root).collect())


def instance_rows(seed, batches):
    rng, rows = random.Random(seed), []
    for batch in batches:
        for n in range(1, 41):
            label = rng.choice(["pos", "neg"])
            features = [rng.randrange(6) + 3 * (label == "pos") for _ in range(rng.randrange(5))]
            rows.append((f"indexed/{batch}.indexed", n, " ".join([f"{batch}-{n}", label, *map(str, features)])))
    return rows


def test_models_of_years_equal_separate_training(spark, scratch):
    root = put(spark, scratch, instance_lines=instance_rows(4, ["2014-01-01-n000", "2014-02-01-n000", "2015-01-01-n000", "2016-01-01-n000"]))
    found = {(r.train_year, r.test_year): (r.n, r.correct) for r in diagnosis.accuracy_across_years(spark, root, lr=0.5, out=f"{scratch}/out").collect()}
    rows = read_instances(spark, f"{scratch}/out/instances").collect()
    expected = {}
    for year in ("2014", "2015", "2016"):
        own = spark.createDataFrame([r for r in rows if r.batch[:4] == year and r.split == "train"], "file_name string, line_no long, doc_id string, label int, features array<int>, batch string, split string, year string")
        weights = {r.feature: r.weight for r in tr.train_gd(own, 3, 0.5, 0.0001).collect()}
        assert {r.feature: r.weight for r in read_model(spark, f"{scratch}/out/models/year={year}").collect()} == pytest.approx(weights)
        for other in ("2014", "2015", "2016"):
            test = [r for r in rows if r.batch[:4] == other and r.split == "test"]
            expected[year, other] = len(test), sum((total(weights, r.features) > 0) == (r.label == 1) for r in test)
    assert found == expected


def test_suspect_labels(spark, scratch):
    root = put(spark, scratch, instance_lines=instance_rows(5, ["2014-01-01-n000", "2015-01-01-n000"]))
    rows = instances.parse_instances(spark, root).collect()
    kept = {r.doc_id for r in instances.balance_classes(spark, root).collect()}
    fold = {r.doc_id: int(hashlib.md5(" ".join(map(str, r.features)).encode()).hexdigest()[:8], 16) % 5 for r in rows}
    models = [trained([(r.label, r.features) for r in rows if r.doc_id in kept and fold[r.doc_id] != k]) for k in range(5)]
    score = {r.doc_id: total(models[fold[r.doc_id]], r.features) for r in rows}
    chance = {d: 1 / (1 + math.exp(-s)) for d, s in score.items()}
    positive, negative = ([chance[r.doc_id] for r in rows if r.label == y] for y in (1, 0))
    high, low = sum(positive) / len(positive), sum(negative) / len(negative)
    found = diagnosis.suspect_labels(spark, root).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.fold, r.score) == (fold[r.doc_id], pytest.approx(score[r.doc_id]))
        assert r.suspect == (chance[r.doc_id] <= low if r.label else chance[r.doc_id] >= high)


def test_paired_runs(spark, scratch):
    rng, lines = random.Random(6), []
    for run in ("c", "a", "b"):
        for n in range(60):
            gold, guess = rng.choice(["pos", "neg"]), rng.choice(["pos", "neg"])
            lines.append((f"predictions/{run}/part-{n % 3}", n, f"(d-{rng.randrange(40)},{gold},1.0,{guess})"))
    lines.append(("predictions/alone/part-0", 1, "(other,pos,1.0,pos)"))
    root = put(spark, scratch, prediction_lines=lines)
    right = defaultdict(dict)
    for name, _, line in sorted(lines):
        doc, gold, _, guess = line[1:-1].split(",")
        right[name.split("/")[1]].setdefault(doc, gold == guess)
    expected = {}
    for a, b in (("a", "b"), ("a", "c"), ("b", "c")):
        pairs = Counter((right[a][d], right[b][d]) for d in right[a].keys() & right[b].keys())
        one, two = pairs[True, False], pairs[False, True]
        expected[a, b] = (pairs[True, True], one, two, pairs[False, False], pytest.approx((one - two) / math.sqrt(one + two)))
    assert {(r.run_a, r.run_b): tuple(r)[2:] for r in evaluation.paired_run_comparison(spark, root).collect()} == expected


def test_label_balance_by_author(spark, scratch):
    def post(n, author, text):
        return (n, "x", None, "en", text, author, "name", "web", None, "feed.2015-07-01-12.gz", n, None)

    happy, sad = "a long enough text about it :)", "a long enough text about it :("
    posts = [post(1, 7, happy), post(1, 7, happy), post(2, 7, sad), post(3, None, sad), post(4, 8, "no marker in this one, none")]
    root = put(spark, scratch, tweets=posts, lexicon=LEXICON)
    assert {r.user_id: tuple(r)[1:] for r in labelling.label_balance_by_author(spark, root).collect()} == {7: (2, 1, 2 / 3, 0.75), None: (0, 1, 0.0, 0.25)}


def test_scores_are_summed_inside_the_row(spark, scratch):
    rows = [("f", 1, [1, 1, 2, 9]), ("f", 1, [1, 1, 2, 9]), ("g", None, []), ("g", 2, None)]
    data = spark.createDataFrame(rows, "file_name string, line_no long, features array<int>")
    model = spark.createDataFrame([(1, 0.5), (2, -2.0), (2, 0.25)], "feature int, weight double")
    found = scoring.score(data, model)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
    expected = [("f", 1, -0.75), ("f", 1, -0.75), ("g", 2, 0.0), ("g", None, 0.0)]
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert sorted(map(tuple, scoring.score(data, model, max_rows=2).collect()), key=str) == expected
