"""Calibration, drift, topics, marker suggestions and growing training data, against plain Python.

All posts, users and predictions are made up for the tests.
"""

import math
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from moodspark.functions.features import featurize
from moodspark.functions.text import clean_text
from moodspark.operators.calibration import calibrate
from moodspark.plans import labelling, training, trends
from moodspark.plans.evaluation import DEFAULT_RUN, OTHER_RUN
from moodspark.sources.formats import read_model
from pyspark.sql import functions as F
from test_diagnosis import LEXICON, instance_rows, put, total, trained


def test_calibration_equals_the_max_min_formula(spark):
    rng = random.Random(1)
    rows = [(run, rng.choice([-0.0, 0.0, 0.5, *range(1, span)]) * 1.0, int(rng.random() < 0.6)) for run, span in (("a", 12), ("b", 90), ("c", 3)) for _ in range(120)]
    rows += [("d", float(x), y) for x, y in enumerate([0, 1, 0, 1], 1)] + [("e", -x / 7, x % 2) for x in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many ranges
    try:
        found = calibrate(spark.createDataFrame(rows, "run string, score double, gold int")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for run in "abcde":
        scores = sorted({x for r, x, _ in rows if r == run})
        gold = [[y for r, x, y in rows if r == run and x == s] for s in scores]
        sums, counts = [0], [0]
        for g in gold:
            sums.append(sums[-1] + sum(g))
            counts.append(counts[-1] + len(g))

        def mean(a, b):
            return (sums[b + 1] - sums[a]) / (counts[b + 1] - counts[a])

        fit = [max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i in range(len(scores))]
        own = sorted((r for r in found if r.run == run), key=lambda r: r.step)
        assert [r.step for r in own] == list(range(1, len(set(fit)) + 1))
        assert all(a.probability < b.probability for a, b in zip(own, own[1:]))
        for s, value in zip(scores, fit):
            (step,) = [r for r in own if r.low <= s <= r.high]
            assert step.probability == pytest.approx(value)
        assert sum(r.n for r in own) == counts[-1] and sum(r.positives for r in own) == sums[-1]


def post(i, text, created="Wed Jul 01 12:00:00 +0000 2015", user=1, hour=1, line=None, lang="en"):
    return (i, created, None, lang, text, user, "u", "s", None, "feed.2015-07-01-12.gz", line or i, datetime(2015, 7, 1, hour))


def models(spark, texts):
    """Two runs with seeded weights for the features of ``texts``, one of which lacks some."""
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", featurize(clean_text(F.col("text"))).alias("f")).collect()
    rng, features = random.Random(2), sorted({f for r in rows for f in r.f})
    runs = {run: {f: rng.choice([-1.5, 1.0]) for f in features if rng.random() < 0.8} for run in (DEFAULT_RUN, OTHER_RUN)}
    lines = [(f"models/{run}/part-0", i, f"({f},{w})") for run, weights in runs.items() for i, (f, w) in enumerate(weights.items())]
    return lines, {run: {r.text: int(total(weights, r.f) > 0) for r in rows} for run, weights in runs.items()}


def test_drift_and_topics(spark, scratch):
    rng = random.Random(3)
    words = "sunny rainy #Monday #monday #FRIDAY coffee trains late &#35;early again @you http://a.b/#no a#x".split()
    dates = ["Wed Jul 01 23:30:00 +0000 2015", "Wed Jul 01 23:30:00 -0100 2015", "Sat Aug 01 00:10:00 +0000 2015", "Thu Oct 01 09:00:00 +0000 2015", "2015-07-01"]
    posts = [post(i, " ".join(rng.choices(words, k=5)), rng.choice(dates)) for i in range(150)]
    posts += [post(i, "#monday again and later", dates[0], hour=5, line=1000 + i) for i in range(40)] + [post(900, "#monday", lang="de"), post(901, "tag", dates[0])]
    lines, classes = models(spark, {p[4] for p in posts})
    root = put(spark, scratch, tweets=posts, model_lines=lines)
    day = dict(zip(dates, ["2015-07-01", "2015-07-02", "2015-08-01", "2015-10-01"]))

    drift = defaultdict(lambda: [0, 0])
    for p in posts:
        if p[1] in day and p[3] == "en":
            drift[day[p[1]]][0] += 1
            drift[day[p[1]]][1] += classes[DEFAULT_RUN][p[4]] != classes[OTHER_RUN][p[4]]
    found = trends.model_drift_by_day(spark, root).collect()
    assert {str(r.day): [r.posts, r.differing] for r in found} == drift and sum(r.differing for r in found)
    assert all(r.share == r.differing / r.posts for r in found)

    first, topics = {}, defaultdict(lambda: [0, 0])
    for p in sorted((p for p in posts if p[1] in day and p[3] == "en"), key=lambda p: (p[11], p[9], p[10])):
        first.setdefault(p[0], p)
    for p in first.values():
        text = re.sub(r"http\S*|@\w+", "", p[4].replace("&#35;", "#"))
        for topic in {t.lower() for t in re.findall(r"#(\w{2,})", text)}:
            topics[topic, day[p[1]][:7]][0] += 1
            topics[topic, day[p[1]][:7]][1] += classes[DEFAULT_RUN][p[4]]
    found = trends.hashtag_sentiment(spark, root).collect()
    assert {(r.topic, r.month): [r.posts, r.positives] for r in found} == topics and {"monday", "friday", "early"} == {r.topic for r in found}
    shares = {k: b / a for k, (a, b) in topics.items()}
    for r in found:
        earlier = [m for t, m in topics if t == r.topic and m < r.month]
        assert r.share == shares[r.topic, r.month]
        assert r.change == (pytest.approx(r.share - shares[r.topic, max(earlier)]) if earlier else None)


def test_suggested_markers(spark, scratch):
    end = " and enough words here"
    texts = [("yay :) \U0001F600\U0001F600", 1), ("yay :) \U0001F600", 1), ("yay :) ^_^", 2), ("meh :( ^_^ ❤️", 3), ("meh :( x\U0001F600y", None), ("so ^_^　ab :-D", 4), (":) :( =/", 5)]
    root = put(spark, scratch, tweets=[*[post(i, t + end, user=u) for i, (t, u) in enumerate(texts)], post(90, ":) =P", user=9), post(91, "=P" + end, lang="de")], lexicon=LEXICON)
    usual = math.log(3 / 2)
    expected = {":)": (2, 0, 0, True), ":(": (0, 1, 0, True), "\U0001F600": (1, 0, 0, False), "^_^": (1, 1, 1, False), "❤": (0, 1, 0, False), ":-D": (0, 0, 1, False), "=/": (0, 0, 0, False)}
    found = {r.candidate: r for r in labelling.suggest_markers(spark, root).collect()}
    assert {c: (r.positive, r.negative, r.unmatched, r.known) for c, r in found.items()} == expected
    assert all(r.lean == pytest.approx(math.log((r.positive + 1) / (r.negative + 1)) - usual) for r in found.values())


def test_monthly_retraining_continues_after_a_stop(spark, scratch, monkeypatch):
    batches = ["2014-11-01-n000", "2014-11-09-n000", "2015-01-01-n000", "2015-02-01-n000"]
    root = put(spark, scratch, instance_lines=instance_rows(6, batches))
    train, calls = training.tr.train_gd, []

    def stops(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return train(*args, **kwargs)

    monkeypatch.setattr(training.tr, "train_gd", stops)
    with pytest.raises(RuntimeError):
        training.monthly_retraining(spark, root, lr=0.5, out=f"{scratch}/out")
    found = {r.month: r for r in training.monthly_retraining(spark, root, lr=0.5, out=f"{scratch}/out").collect()}
    assert len(calls) == 4  # the two finished months aren't trained again
    rows = spark.read.parquet(f"{scratch}/out/instances").collect()
    weights = defaultdict(float)
    for month in ("2014-11", "2015-01", "2015-02"):
        own = [(r.label, r.features) for r in rows if str(r.month)[:7] == month]
        right = sum((total(weights, f) > 0) == (y == 1) for y, f in own)
        weights = trained(own, lr=0.5, start=weights)
        assert (found[month].n, found[month].correct, found[month].features) == (len(own), right, len(weights))
        saved = {r.feature: r.weight for r in read_model(spark, f"{scratch}/out/models/month={month}").collect()}
        assert saved == pytest.approx(dict(weights))
    assert found["2014-11"].accuracy == 0.5


def test_accuracy_by_train_size(spark, scratch):
    root = put(spark, scratch, instance_lines=instance_rows(7, [f"2015-0{m}-01-n000" for m in range(1, 7)]))
    found = {r.size: r for r in training.accuracy_by_train_size(spark, root, lr=0.1).collect()}
    split = training.split_instances(spark, root)
    assert sorted(found) == [1, 2, 4, 8, 16, 32, 64] and {r.n for r in found.values()} == {split.where("split = 'test'").count()}
    assert found[64].train_rows == split.where("split = 'train'").count() > found[8].train_rows
    model = {r.feature: r.weight for r in training.tr.train_sgd(split.where("split = 'train'"), 3, 0.1, 0.0, 64, order_seed=17).collect()}
    assert found[64].correct == sum((total(model, r.features) > 0) == (r.label == 1) for r in split.where("split = 'test'").collect())


def test_jobs_over_empty_tables(spark, scratch):
    root = put(spark, scratch, tweets=[], model_lines=[], lexicon=LEXICON, instance_lines=[])
    assert not trends.model_drift_by_day(spark, root).count() + trends.hashtag_sentiment(spark, root).count() + labelling.suggest_markers(spark, root).count()
    assert training.monthly_retraining(spark, root).count() == 0
    assert {(r.size, r.train_rows, r.n, r.accuracy) for r in training.accuracy_by_train_size(spark, root).collect()} == {(s, 0, 0, None) for s in (1, 2, 4, 8, 16, 32, 64)}
