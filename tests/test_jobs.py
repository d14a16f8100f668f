"""Values of whole jobs on small tables, against expectations in plain Python.  All rows are made up for the tests."""

import gzip
import hashlib
import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from moodspark.operators import training as tr
from moodspark.operators.scoring import apply_model
from moodspark.plans import crawl, evaluation, instances, labelling, training
from moodspark.plans.tables import SCHEMAS
from moodspark.sources.formats import read_instances
from moodspark.sources.posts import read_posts
from moodspark.streaming import jobs

LEXICON = [(":)", "pos", 1), ("<3", "pos", 2), (":(", "neg", 1)]
BATCH = "2015-07-01-n000"
MODELS = {evaluation.DEFAULT_RUN: {1: 0.5, 2: -0.25, 3: 0.125}, evaluation.OTHER_RUN: {1: 0.25, 2: 0.5, 4: -1.0}}


def put(spark, root, **tables):
    """Write small input tables; a list of lists gives one file for each inner list."""
    for name, rows in tables.items():
        for i, part in enumerate(rows if isinstance(rows[0], list) else [rows]):
            mode = "append" if i else "overwrite"
            spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(f"{root}/{name}.parquet")
    return root


def post(n, text, lang="en", created=datetime(2015, 7, 1, 12, tzinfo=timezone.utc), received=None, file_name="feed.2015-07-01-12.gz"):
    stamp = created.strftime("%a %b %d %H:%M:%S +0000 %Y")
    return (n, stamp, None, lang, text, 1, "someone", "web", None, file_name, n, received or created)


def instance_lines(rows):
    return [(f"indexed/{BATCH}.indexed", i + 1, f"{BATCH}-{i + 1} {c} {' '.join(map(str, x))}") for i, (c, x) in enumerate(rows)]


def found(df, *keys):
    """Rows by their keys; a single remaining column stands alone."""
    rest = [c for c in df.columns if c not in keys]
    return {tuple(r[k] for k in keys): tuple(r[c] for c in rest) for r in df.collect()}


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    lines = [(f"models/{run}/part-00000", i, f"({f},{w})") for run, own in MODELS.items() for i, (f, w) in enumerate(own.items())]
    return put(spark, str(tmp_path_factory.mktemp("models")), model_lines=lines)


def test_model_jobs(spark, models):
    one, two = MODELS
    top = found(evaluation.model_top_weights(spark, models, 1), "run", "direction")
    assert top == {(one, "pos"): (1, 1, 0.5), (one, "neg"): (1, 2, -0.25), (two, "pos"): (1, 2, 0.5), (two, "neg"): (1, 4, -1.0)}
    assert found(evaluation.compare_models(spark, models), "feature") == {
        (1,): (0.5, 0.25, -0.25, True), (2,): (-0.25, 0.5, 0.75, False), (3,): (0.125, None, -0.125, False), (4,): (None, -1.0, -1.0, False)
    }
    assert found(evaluation.merge_weights(spark, models), "feature") == {(1,): (0.75,), (2,): (0.25,), (3,): (0.125,), (4,): (-1.0,)}
    assert found(evaluation.average_models(spark, models), "feature") == {(1,): (0.375, 2), (2,): (0.125, 2), (3,): (0.0625, 1), (4,): (-0.5, 1)}


def test_feature_statistics(spark, scratch):
    root = put(spark, scratch, instance_lines=instance_lines([("pos", [7] * 150 + [8]), ("neg", list(range(100, 149)))]))
    assert found(instances.heavy_features_approx(spark, root), "feature") == {(7,): (0.75,)}
    lines, distinct = found(instances.distinct_features_approx(spark, root), "year")[("2015",)]
    assert lines == 2 and abs(distinct - 51) <= 2


def test_dataset_stats(spark, scratch):
    lines = ['{"text": "two words", "label": "1"}', '{"text": "é", "label": "0"}', '{"text": "no label "}', "broken"]
    root = put(spark, scratch, tagged_lines=[(f"tagged/{BATCH}.txt", i, line) for i, line in enumerate(lines)])
    size = sum(len(line.encode()) + 1 for line in lines[:3])
    assert found(instances.dataset_stats(spark, root), "year") == {("2015",): (3, 1, 2, size, (9 + 1 + 9) / 3, (2 + 1 + 2) / 3)}


def test_marker_counts_and_yield(spark, scratch):
    texts = ["a good day for everyone :)", "a good day <3 and again :)", "bad day for everybody :(", "torn between the two :) :(", "nothing at all to see here", "short :)"]
    posts = [post(i, t) for i, t in enumerate(texts)] + [post(0, texts[0]), post(9, texts[0], lang="de"), post(None, texts[0])]
    root = put(spark, scratch, tweets=posts, lexicon=LEXICON)
    assert found(labelling.marker_hit_counts(spark, root), "marker") == {
        (":)",): ("pos", 1, 5, 4, 1), ("<3",): ("pos", 2, 1, 1, 0), (":(",): ("neg", 1, 2, 2, 1)
    }
    assert found(labelling.label_yield_by_batch(spark, root), "batch") == {("2015-07-01-12",): (7, 1, 1, 1, 3, 1)}


def test_token_jobs(spark, scratch):
    root = put(spark, scratch, tweets=[post(1, "RT the match starts 8pm !!!!!"), post(2, "the end")])
    assert [r.token for r in labelling.tweet_tokens(spark, root).where("id = 1").orderBy("pos").collect()] == ["RT", "the", "match", "starts", "8pm", "!!!"]
    assert [r.token for r in labelling.drop_stopwords(spark, root).orderBy("id", "pos").collect()] == ["match", "starts", "8pm", "!!!", "end"]
    assert found(labelling.token_kind_counts(spark, root), "kind") == {
        ("stopword",): ("2015-07-01-12", 3, 2), ("word",): ("2015-07-01-12", 4, 2), ("punctuation",): ("2015-07-01-12", 1, 1)
    }


def test_score_quantiles(spark, scratch):
    lines = [("predictions/r/part-00000", i, f"(d-{i},pos,{float(i)},pos)") for i in range(101)]
    root = put(spark, scratch, prediction_lines=lines)
    rows = evaluation.score_quantiles_approx(spark, root).collect()
    assert rows and all(r.n == 101 and abs(r.value - 100 * r.q) <= 1 for r in rows)


def gram_ids(text):
    grams = [text.lower()[i : i + 4] for i in range(len(text) - 4)]
    return [int(hashlib.md5(g.encode()).hexdigest()[:8], 16) % 1_000_000 for g in grams]


def test_daily_share_uses_utc_days(spark, scratch):
    up, down = "wonderful wonderful", "terrible terrible"
    lines = [(f"models/{evaluation.DEFAULT_RUN}/part-0", i, f"({f},{w})") for t, w in ((up, 1.0), (down, -1.0)) for i, f in enumerate(set(gram_ids(t)))]
    early = datetime(2015, 7, 1, 2, tzinfo=timezone.utc)
    root = put(spark, scratch, model_lines=lines, tweets=[post(1, up, created=early), post(2, down, created=early), post(3, up, created=early + timedelta(days=1))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {str(r.day): (r.posts, r.positives, r.share) for r in evaluation.daily_positive_share(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {"2015-07-01": (2, 1, 0.5), "2015-07-02": (1, 1, 1.0)}


def test_build_dataset_and_its_files(spark, scratch):
    """Positions and splits of a crawl whose hours hold several posts of both classes."""
    pattern = "PPNPNPPNNPNPNPNPP"
    text = "number {} of the posts about this day"
    posts = [post(i + 1, text.format(chr(97 + i)) + (" :)" if c == "P" else " :(")) for i, c in enumerate(pattern)]
    root = put(spark, scratch, tweets=posts, lexicon=LEXICON)
    for _ in range(2):  # a rerun replaces the files
        rows = instances.build_dataset(spark, root, out=f"{scratch}/out").collect()
    split = {int(r.doc_id.rpartition("-")[2]): r.split for r in rows}
    assert split == {n: "test" if n in (1, 10, 11) else "train" for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13)}
    assert {r.doc_id: r.label for r in rows} == {f"2015-07-01-12-{n}": "pos" if pattern[n - 1] == "P" else "neg" for n in split}
    for r in rows:
        n = int(r.doc_id.rpartition("-")[2])
        assert list(r.features)[:20] == gram_ids(text.format(chr(96 + n)))[:20]
    back = read_instances(spark, f"{scratch}/out")
    assert sorted((r.doc_id, r.split, r.year, r.features) for r in back.collect()) == sorted((r.doc_id, r.split, "2015", r.features) for r in rows)
    assert back.where("split = 'test'").count() == 3


ROWS = [("pos" if i * 7 % 5 < 2 else "neg", [i % 3, i % 4, i * 7 % 5 // 2 + 10]) for i in range(60)]


def test_split_files_keep_batch_and_split(spark, scratch):
    root = put(spark, scratch, instance_lines=instance_lines(ROWS))
    for _ in range(2):
        rows = instances.balance_and_split(spark, root, out=f"{scratch}/out").collect()
    back = read_instances(spark, f"{scratch}/out").collect()
    assert sorted((r.doc_id, r.batch, r.label, r.split) for r in back) == sorted((r.doc_id, r.batch, r.label, r.split) for r in rows)
    sizes = found(instances.combine_all(spark, root, out=f"{scratch}/all"), "split")
    for name, (n, positives, negatives) in ((k[0], v) for k, v in sizes.items()):
        own = [r.label for r in rows if r.split == name]
        assert (n, positives, negatives) == (len(own), sum(own), len(own) - sum(own))
        assert read_instances(spark, f"{scratch}/all").where(f"split = '{name}'").count() == n


def held_out_curve(rows, epochs, lr):
    """Rows, and rows classified right, of the test split after each full-batch epoch."""
    weights, curve = defaultdict(float), []
    for _ in range(epochs):
        residual, n = defaultdict(float), defaultdict(int)
        for r in (r for r in rows if r.split == "train"):
            miss = r.label - 1 / (1 + math.exp(-sum(weights[f] for f in r.features)))
            for f in r.features:
                residual[f] += miss
                n[f] += 1
        for f in n:
            weights[f] += lr * residual[f] / n[f]
        test = [r for r in rows if r.split == "test"]
        curve.append((len(test), sum((sum(weights[f] for f in r.features) > 0) == (r.label == 1) for r in test)))
    return curve


def test_held_out_evaluation_and_sweep(spark, scratch):
    grid = [(1, "gd", 1, 0.1, 0.0, None, None, 17), (2, "gd", 3, 0.1, 0.0, None, None, 17), (3, "mbsgd", 2, 0.1, 0.0, 1.0, None, 17), (4, "sgd", 1, 0.1, 0.0, None, 2, 17)]
    root = put(spark, scratch, instance_lines=instance_lines(ROWS), sweep_grid=grid)
    curve = held_out_curve(instances.balance_and_split(spark, root).collect(), 3, 0.1)
    by_epoch = found(training.accuracy_by_epoch(spark, root), "epoch")
    assert by_epoch == {(e + 1,): (n, right, right / n) for e, (n, right) in enumerate(curve)}
    final = training.train_and_evaluate(spark, root).first()
    assert (final.n, final.correct, final.accuracy) == (*curve[2], curve[2][1] / curve[2][0])
    results = {r.config_id: (r.n, r.correct) for r in training.sweep(spark, root).collect()}
    assert [results[c] for c in (1, 2, 3)] == [curve[0], curve[2], curve[1]] and results[4][0] == curve[0][0]
    spread = {r.config_id: (r.n, r.correct) for r in training.sweep_parallel(spark, root, 3).collect()}
    train, test = (instances.balanced_split(spark, root).where(f"split = '{s}'") for s in ("train", "test"))
    model = tr.train_sgd(train, 1, 0.1, 0.0, shards=6, order_seed=17)
    alone = apply_model(test, model).where("gold = prediction").count()
    assert spread == {c: results[c] for c in (1, 2, 3)} | {4: (curve[0][0], alone)}
    best = {r.optimizer: r.config_id for r in training.best_configs(spark, root).collect()}
    assert best == {"gd": max((1, 2), key=lambda c: (results[c][1], -c)), "mbsgd": 3, "sgd": 4}


def test_ingest_of_crawl_files(spark, scratch):
    folder = f"{scratch}/crawl"
    os.makedirs(folder)
    good = {"id": 5, "text": "hello", "lang": "en", "created_at": "x"}
    lines = {"12": [json.dumps(good), "{broken", json.dumps(good | {"lang": "de"})], "13": ['{"delete": 1}', json.dumps(good | {"id": 6})]}
    for hour, own in lines.items():
        with gzip.open(f"{folder}/feed.2015-07-01-{hour}.gz", "wt") as f:
            f.write("\n".join(own) + "\n")
    for _ in range(2):  # a rerun replaces both outputs
        kept = crawl.ingest_crawl_files(spark, folder, f"{scratch}/posts", f"{scratch}/bad")
    expected = [("2015-07-01-12", 1, 5), ("2015-07-01-13", 2, 6)]
    assert sorted((r.batch, r.line_no, r.id) for r in kept.collect()) == expected
    assert sorted((r.batch, r.line_no, r.id) for r in read_posts(spark, f"{scratch}/posts").collect()) == expected
    bad = {(r.file_name[-5:-3], r.line_no): (r.reason, r.line) for r in spark.read.json(f"{scratch}/bad").collect()}
    assert bad == {("12", 2): ("malformed", "{broken"), ("13", 1): ("no_text", '{"delete": 1}')}


def test_label_streams_survive_batches_and_restarts(spark, scratch):
    """The same posts in one file and in three, one of them dated two days ahead."""
    noon = datetime(2015, 7, 1, 12, tzinfo=timezone.utc)
    happy, sad = "a good day for everyone here :)", "a bad day for everyone here :("
    arrivals = [
        [post(1, happy), post(2, happy, created=noon + timedelta(days=2), received=noon)],
        [post(3, sad, created=noon + timedelta(hours=2)), post(4, happy, created=noon + timedelta(hours=2))],
        [post(5, sad, received=noon + timedelta(hours=9))],
    ]
    one = put(spark, f"{scratch}/one", tweets=sum(arrivals, []), lexicon=LEXICON)
    hours = found(jobs.hourly_label_counts_stream(spark, one, path=f"{scratch}/hours-one"), "hour")
    assert sorted(hours.values()) == [(1, 0, 0), (1, 0, 1), (1, 1, 0)]
    grown = put(spark, f"{scratch}/grown", tweets=arrivals[0], lexicon=LEXICON)
    for more in (*arrivals[1:], None):  # every run resumes from its checkpoint
        counts = jobs.hourly_label_counts_stream(spark, grown, path=f"{scratch}/hours")
        labelled = jobs.label_tweets_stream(spark, grown, path=f"{scratch}/labels")
        if more:
            spark.createDataFrame(more, SCHEMAS["tweets"]).write.mode("append").parquet(f"{grown}/tweets.parquet")
    assert found(counts, "hour") == hours
    assert sorted(labelled.collect()) == sorted(labelling.label_tweets(spark, grown).select(*labelled.columns).collect())


def test_subsample_numbers_only_candidate_chunks(spark):
    from moodspark.operators.datasets import shuffle_positions, subsample

    rows = spark.range(3000).selectExpr("'f' as file_name", "id as line_no")
    whole = {r.line_no for r in shuffle_positions(rows, 5).where("position <= 40").collect()}
    assert {r.line_no for r in subsample(rows, 40, 5).collect()} == whole
    assert subsample(rows.limit(0), 40, 5).count() == 0
