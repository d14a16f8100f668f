"""Per-row training in a seeded order against a plain loop over the same shards."""

import hashlib

import pytest

from moodspark.operators.passes import sigmoid
from moodspark.operators.training import train_sgd


def test_shuffled_training_equals_a_plain_loop(spark):
    rows = [(f"f{i % 3}", i, i % 2, [i % 5, 7, i % 5, 10 + i]) for i in range(40)]
    data = spark.createDataFrame(rows, "file_name string, line_no bigint, label int, features array<int>")
    found = {r.feature: r.weight for r in train_sgd(data.repartition(5), 2, 0.1, 0.01, shards=4, order_seed=17).collect()}

    def code(row):
        return hashlib.md5(f"17:{row[0]}:{row[1]}".encode()).hexdigest()

    model = {}
    for _ in range(2):
        changes = {}
        for shard in range(4):
            own = dict(model)
            touched = set()
            for _, _, y, features in sorted((r for r in rows if int(code(r)[:8], 16) % 4 == shard), key=code):
                p = sigmoid(sum(own.get(f, 0.0) for f in features))
                for f in features:
                    own[f] = own.get(f, 0.0) + 0.1 * (y - p - 2 * 0.01 * own.get(f, 0.0))
                    touched.add(f)
            for f in touched:
                changes.setdefault(f, []).append(own[f] - model.get(f, 0.0))
        for f, c in changes.items():
            model[f] = model.get(f, 0.0) + sum(c) / len(c)
    assert found == pytest.approx(model, abs=1e-12)
