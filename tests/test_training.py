import pytest
from pyspark.sql import functions as F

from moodspark.operators import training as tr
from moodspark.operators.metrics import accuracy, roc_auc, roc_auc_binned
from moodspark.operators.scoring import apply_model

SCHEMA = "file_name string, line_no bigint, doc_id string, label int, features array<int>"
ROWS = [("f", 1, "a", 1, [1, 2, 2]), ("f", 2, "b", 0, [2, 3]), ("f", 3, "c", 1, [1])]


def inst(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def weights(model):
    return {r["feature"]: r["weight"] for r in model.collect()}


def close(got, expected, tol=1e-8):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=tol), k


def test_gd_one_epoch(spark):
    close(weights(tr.train_gd(inst(spark), 1, 0.5, 0.1)), {1: 0.25, 2: 0.083333333, 3: -0.25})


def test_gd_two_epochs_and_minibatch_fraction_one(spark):
    expected = {1: 0.433784540, 2: 0.131033301, 3: -0.454214758}
    close(weights(tr.train_gd(inst(spark), 2, 0.5, 0.1)), expected)
    close(weights(tr.train_minibatch(inst(spark), 2, 0.5, 0.1, fraction=1.0)), expected)


def test_sgd_one_shard(spark):
    expected = {1: 0.443911750, 2: 0.119216748, 3: -0.308283252}
    close(weights(tr.train_sgd(inst(spark), 1, 0.5, 0.1, shards=1)), expected)


def test_sgd_restart_scales_one_epoch(spark):
    one = weights(tr.train_sgd(inst(spark), 1, 0.5, 0.1, shards=1))
    two = weights(tr.train_sgd(inst(spark), 2, 0.5, 0.1, shards=1, restart=True))
    close(two, {k: 2 * v for k, v in one.items()})


def test_sgd_shards_average_changes(spark):
    # Two shards: rows a and c go to shard 0, b to shard 1; feature 2 is touched by both.
    import math

    p_c = 1 / (1 + math.exp(-0.25))
    expected = {1: 0.25 + 0.5 * (1 - p_c), 2: (0.5 + -0.25) / 2, 3: -0.25}
    close(weights(tr.train_sgd(inst(spark), 1, 0.5, 0.0, shards=2)), expected)


def test_laws_duplicate_rows_and_flipped_labels(spark):
    base = weights(tr.train_gd(inst(spark), 2, 0.3, 0.05))
    doubled = [(f, n + 10 * k, d, y, x) for k in range(2) for (f, n, d, y, x) in ROWS]
    close(weights(tr.train_gd(inst(spark, doubled), 2, 0.3, 0.05)), base)
    flipped = [(f, n, d, 1 - y, x) for (f, n, d, y, x) in ROWS]
    close(weights(tr.train_gd(inst(spark, flipped), 2, 0.3, 0.05)), {k: -v for k, v in base.items()})


def test_resume_from_saved_epoch(spark, scratch):
    path = f"{scratch}/gd"
    tr.train_gd(inst(spark), 1, 0.5, 0.1, path=path)
    resumed = weights(tr.train_gd(inst(spark), 2, 0.5, 0.1, path=path))
    close(resumed, {1: 0.433784540, 2: 0.131033301, 3: -0.454214758})


def test_many_configs_match_single_runs(spark):
    configs = [tr.Config(cfg=1, epochs=2, lr=0.5, reg=0.1), tr.Config(cfg=2, epochs=1, lr=0.5, reg=0.1)]
    m = tr.train_many(inst(spark), configs)
    close(weights(m.where("cfg = 1").drop("cfg")), {1: 0.433784540, 2: 0.131033301, 3: -0.454214758})
    close(weights(m.where("cfg = 2").drop("cfg")), {1: 0.25, 2: 0.083333333, 3: -0.25})


def test_models_never_pass_through_the_driver(spark, monkeypatch):
    from pyspark import RDD
    from pyspark.sql.classic.dataframe import DataFrame as Table

    def refuse(*_):
        raise AssertionError("a model went to the driver")

    start = spark.createDataFrame([(3, 0.5)], "feature int, weight double")
    with monkeypatch.context() as patched:
        for owner, name in ((Table, "toArrow"), (Table, "collect"), (RDD, "treeReduce")):
            patched.setattr(owner, name, refuse)
        models = [tr.train_minibatch(inst(spark), 2, 0.5, 0.1, fraction=0.5), tr.train_gd(inst(spark), 1, 0.5, 0.1, start=start), tr.train_sgd(inst(spark), 1, 0.5, 0.1, shards=2)]
    assert all(m.count() for m in models)


def test_minibatch_step_count_truncates():
    assert tr.Config(optimizer="mbsgd", epochs=3, fraction=0.1).steps == 30
    assert tr.Config(optimizer="mbsgd", epochs=7, fraction=0.07).steps == 99
    with pytest.raises(ValueError):
        tr.Config(optimizer="mbsgd", epochs=1, fraction=0.0).steps


def test_scoring_keeps_every_row(spark):
    model = tr.train_gd(inst(spark), 1, 0.5, 0.1)
    rows = [("g", 1, "x", 1, [1, 1]), ("g", 2, "y", 0, [1, 3]), ("g", 3, "z", 0, [99]), ("g", 4, "w", 1, [])]
    got = {r["doc_id"]: (r["score"], r["prediction"]) for r in apply_model(inst(spark, rows), model).collect()}
    assert got["x"] == (pytest.approx(0.5), 1)
    assert {k: v[1] for k, v in got.items() if k != "x"} == {"y": 0, "z": 0, "w": 0}
    assert got["y"][0] == pytest.approx(0.0) and got["z"][0] == 0.0 and got["w"][0] == 0.0


def test_metrics_golden(spark):
    rows = [(1, 2.0), (1, 0.5), (0, 0.5), (1, 0.0), (0, -1.0)]
    df = spark.createDataFrame(rows, "gold int, score double").withColumns(
        {"run": F.lit("r"), "predicted": (F.col("score") > 0).cast("int"), "doc_id": F.lit("d")}
    )
    assert accuracy(df).first()["accuracy"] == pytest.approx(0.6)
    assert roc_auc(df).first()["auc"] == pytest.approx(0.75)
    assert roc_auc_binned(df).first()["auc"] == pytest.approx(0.75)


def test_auc_ties_negative_zero_and_missing_class(spark):
    df = spark.createDataFrame([(1, 0.0), (0, -0.0)], "gold int, score double").withColumn("run", F.lit("r"))
    assert roc_auc(df).first()["auc"] == pytest.approx(0.5)
    only = spark.createDataFrame([(1, 0.3)], "gold int, score double").withColumn("run", F.lit("r"))
    assert roc_auc(only).first()["auc"] is None


def _brute_minibatch(rows, steps, lr, reg, members):
    """Plain-Python mini-batch steps; ``members[s]`` is the set of (file, line) sampled at step s."""
    import math
    from collections import Counter

    w = {}
    for s in range(steps):
        batch = [r for r in rows if (r[0], r[1]) in members[s]]
        p = {}
        for f, n, _, y, feats in batch:
            p[(f, n)] = 1 / (1 + math.exp(-sum(w.get(x, 0.0) for x in feats)))
        res, cnt = Counter(), Counter()
        for f, n, _, y, feats in batch:
            for x, c in Counter(feats).items():
                res[x] += c * (y - p[(f, n)])
                cnt[x] += c
        for x in cnt:
            old = w.get(x, 0.0)
            w[x] = old + lr * (res[x] / cnt[x] - 2 * reg * old)
    return w


def test_sweep_mixes_full_and_sampled_configs(spark):
    # One pass over a full-batch and a sampled configuration equals two separate runs.
    df = inst(spark, [("h", i, f"e{i}", (i // 3) % 2, [i % 4, 9, i % 6]) for i in range(1, 31)])
    a = tr.Config(cfg=1, optimizer="gd", epochs=3, lr=0.2)
    b = tr.Config(cfg=2, optimizer="mbsgd", epochs=1, lr=0.2, fraction=0.2, seed=3)
    both = tr.train_many(df, [a, b])
    for c in (a, b):
        alone = weights(tr.train_many(df, [c]).where(F.col("cfg") == c.cfg))
        close(weights(both.where(F.col("cfg") == c.cfg)), alone)


def test_roc_auc_matches_pair_count_across_chunks(spark):
    import random

    rng = random.Random(11)
    # Scores that straddle unit and fine-chunk edges, repeat, and reach extremes.
    pool = [0.0, -0.0, 1.0, 1.0 - 2**-21, 1.0 + 2**-21, -3.5, 2.0**41, -(2.0**45), float("inf"), float("-inf")]
    pool += [rng.uniform(-4, 4) for _ in range(40)]
    rows = []
    for i in range(300):
        s = rng.choice(pool)
        rows.append(("r", f"d{i}", rng.randint(0, 1), s, 0))
    rows.append(("q", "x", 1, 0.5, 0))
    rows.append(("q", "y", 0, 0.5, 0))
    df = spark.createDataFrame(rows, "run string, doc_id string, gold int, score double, predicted int")
    got = {r["run"]: r["auc"] for r in roc_auc(df).collect()}

    def brute(run):
        pos = [s for (r, _, g, s, _) in rows if r == run and g == 1]
        neg = [s for (r, _, g, s, _) in rows if r == run and g == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        return wins / (len(pos) * len(neg))

    assert got["r"] == pytest.approx(brute("r"), abs=1e-12)
    assert got["q"] == pytest.approx(0.5)


def test_gradient_and_continued_training_match_a_plain_loop(spark):
    import math

    model = {1: 0.4, 2: -0.2, 50: 1.5}  # 50 occurs in no row and keeps its weight
    start = spark.createDataFrame(list(model.items()), "feature int, weight double")
    residual, n = {}, {}
    for _, _, _, y, features in ROWS:
        p = 1 / (1 + math.exp(-sum(model.get(f, 0.0) for f in features)))
        for f in features:
            residual[f] = residual.get(f, 0.0) + y - p
            n[f] = n.get(f, 0) + 1
    got = {r.feature: (r.residual, r.n, r.gradient) for r in tr.gradient_table(inst(spark), start).collect()}
    assert got == {f: (pytest.approx(residual[f]), n[f], pytest.approx(residual[f] / n[f])) for f in n}
    expected = model | {f: model.get(f, 0.0) + 0.5 * (residual[f] / n[f] - 0.2 * model.get(f, 0.0)) for f in n}
    close(weights(tr.train_gd(inst(spark), 1, 0.5, 0.1, start=start)), expected)


def test_counts_of_correct_rows_and_empty_tables(spark):
    import numpy as np

    models = {7: (np.array([1, 3]), np.array([1.0, -1.0])), 9: (np.array([], int), np.array([]))}
    assert tr.correct_counts(inst(spark), models) == [(7, 3, 3), (9, 3, 1)]
    assert tr.correct_counts(inst(spark, []), models) == [(7, 0, 0), (9, 0, 0)]
    assert tr.train_gd(inst(spark, []), 2).count() == 0


def test_samples_of_steps_are_independent_and_of_the_right_size():
    import math

    import numpy as np
    from moodspark.operators.passes import sampled_steps

    n, fraction, steps = 20_000, 0.02, 300
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, n)
    rows, step = sampled_steps(keys, fraction, steps)
    assert len(set(zip(rows.tolist(), step.tolist()))) == len(rows)
    bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
    assert (abs(np.bincount(step, minlength=steps) - n * fraction) <= bound).all()
    held = np.zeros((n, steps), np.float32)
    held[rows, step] = 1
    both = (held.T @ held)[np.triu_indices(steps, 1)]  # rows that two steps share
    assert abs(both.mean() - n * fraction**2) < 0.1 and both.max() < n * fraction**2 + 7 * math.sqrt(n * fraction**2)
    again = sampled_steps(keys[::-1], fraction, steps)
    assert set(zip((n - 1 - again[0]).tolist(), again[1].tolist())) == set(zip(rows.tolist(), step.tolist()))
