from pyspark.sql import functions as F

from moodspark.operators import datasets as ds

SCHEMA = "file_name string, line_no bigint, batch string, label int"


def batch(spark, pattern, name="b1"):
    rows = [(f"indexed/{name}.indexed", i + 1, name, 1 if c == "P" else 0) for i, c in enumerate(pattern)]
    return spark.createDataFrame(rows, SCHEMA)


def test_balance_and_split_golden(spark):
    got = ds.balance_and_split(batch(spark, "PPNPNPPNNPNPNPNPP")).collect()
    split = {r["line_no"]: r["split"] for r in got}
    assert sorted(k for k, v in split.items() if v == "test") == [1, 10, 11]
    assert sorted(k for k, v in split.items() if v == "train") == [2, 3, 4, 5, 6, 7, 8, 9, 13]
    kept = [r["label"] for r in got]
    assert kept.count(1) == kept.count(0) == 6


def test_batch_with_one_minority_row_keeps_nothing(spark):
    df = batch(spark, "PPPPN", "b2").unionByName(batch(spark, "PPP", "b3"))
    assert ds.balance_classes(df).count() == 0
    counts = {r["batch"]: (r["positives"], r["negatives"], r["minority"]) for r in ds.class_counts(df).collect()}
    assert counts == {"b2": (4, 1, 1), "b3": (3, 0, 0)}


def test_numbering_across_chunks_matches_a_single_window(spark):
    rows = [(f"f{i % 3}", i, f"b{i % 2}", i % 5) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, batch string, label int")
    got = ds.number_rows(df, ["batch"], ["file_name", "line_no"], chunk_rows=7).collect()
    for b in ("b0", "b1"):
        mine = sorted((r["file_name"], r["line_no"], r["n"]) for r in got if r["batch"] == b)
        assert [n for _, _, n in mine] == list(range(1, len(mine) + 1))


def test_assign_ids(spark):
    df = batch(spark, "PNP", "2015-07-01-n000")
    ids = sorted(r["doc_id"] for r in ds.assign_ids(df).collect())
    assert ids == ["2015-07-01-n000-1", "2015-07-01-n000-2", "2015-07-01-n000-3"]


def test_shuffle_is_a_repeatable_permutation(spark):
    rows = [(f"f{i % 4}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint")
    a = {(r[0], r[1]): r[2] for r in ds.shuffle_positions(df.repartition(3), 17).collect()}
    b = {(r[0], r[1]): r[2] for r in ds.shuffle_positions(df.repartition(7), 17).collect()}
    c = {(r[0], r[1]): r[2] for r in ds.shuffle_positions(df, 18).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))
    assert a != c
    ordered = [k[1] for k, _ in sorted(a.items(), key=lambda kv: kv[1])]
    assert ordered != sorted(ordered)


def test_subsample_exact_and_sample_bounds(spark):
    df = spark.createDataFrame([("f", i) for i in range(1000)], "file_name string, line_no bigint")
    assert ds.subsample(df, 100, 5).count() == 100
    assert ds.subsample(df, 5000, 5).count() == 1000
    assert ds.sample_rows(df, 1.0, 1, 3).count() == 1000
    n = ds.sample_rows(df, 0.1, 1, 3).count()
    assert abs(n - 100) <= 4 * (1000 * 0.1 * 0.9) ** 0.5 + 1
    s1 = {r[1] for r in ds.sample_rows(df, 0.1, 1, 3).collect()}
    s2 = {r[1] for r in ds.sample_rows(df.repartition(5), 0.1, 1, 3).collect()}
    s3 = {r[1] for r in ds.sample_rows(df, 0.1, 1, 4).collect()}
    assert s1 == s2 and s1 != s3


def test_split_sizes_by_year(spark):
    df = ds.with_year(ds.balance_and_split(batch(spark, "PPNPNPPNNPNPNPNPP", "2015-01-01-n000")))
    rows = {r["split"]: (r["rows"], r["positives"], r["negatives"]) for r in ds.split_sizes(df, ["split"]).collect()}
    assert sum(v[0] for v in rows.values()) == 12
    assert sum(v[1] for v in rows.values()) == sum(v[2] for v in rows.values())
    assert df.select(F.collect_set("year")).first()[0] == ["2015"]


def test_positions_across_small_chunks_match_brute_force(spark):
    import random

    from moodspark.operators import datasets as dsx

    rng = random.Random(3)
    rows = []
    for batch in ("b1", "b2", "b3"):
        for f in ("f1", "f2"):
            for line in range(1, rng.randint(4, 30)):
                rows.append((batch, f"{batch}/{f}", line, rng.choice([0, 1, 1])))
    df = spark.createDataFrame(rows, "batch string, file_name string, line_no bigint, label int")
    got = {
        (r["file_name"], r["line_no"]): (r["n"], r["class_rank"], r["kept"], r["i"])
        for r in dsx.positions(df, chunk_rows=3).collect()
    }

    expected = {}
    for batch in ("b1", "b2", "b3"):
        mine = sorted((r for r in rows if r[0] == batch), key=lambda r: (r[1], r[2]))
        pos = sum(1 for r in mine if r[3] == 1)
        minority = min(pos, len(mine) - pos)
        seen = {0: 0, 1: 0}
        kept_so_far = 0
        for n, (_, f, line, y) in enumerate(mine, start=1):
            seen[y] += 1
            kept = seen[y] < minority
            kept_so_far += kept
            expected[(f, line)] = (n, seen[y], kept, kept_so_far if kept else None)
    assert {k: v if v[2] else v[:3] + (None,) for k, v in got.items()} == expected
