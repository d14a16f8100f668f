import pytest

from moodspark.sources import formats as fm
from moodspark.sources.crawl import decode_crawl_lines, quarantine_lines
from moodspark.sources.tagged import parse_tagged_lines

# Made-up crawl lines: a post, a notice, broken and doubled lines.
CRAWL = [
    ('{"id": 5, "text": "caf\\u00e9 \\ud83d\\ude00", "lang": "en", "created_at": "x", "user": {"id": 9, "screen_name": "u"}}', "post"),
    ('  {"delete": {"status": {"id": 1}}}  ', "delete"),
    ('{"limit": {"track": 3}}', "limit"),
    ('{"id": "12", "text": null}', "post"),
    ('{"other": 1}', "other"),
    ('{"id": 1, "text": "a"} {"id": 2, "text": "b"}', None),
    ('{"id": 1, "text": "a"}{"id": 2}', None),
    ('{"id": 1, "text": "a"}] junk', None),
    ('{"id": 1, "text": "a"', None),
    ("", None),
    ("   ", None),
    ("[1, 2]", None),
    ('{"id": 1, "text": "a :]"}', "post"),
]


def crawl(spark):
    rows = [("stream-east-n000.2015-07-01-13.gz", i + 1, line) for i, (line, _) in enumerate(CRAWL)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_decode_exactly_one_object(spark):
    got = {r["line_no"]: r for r in decode_crawl_lines(crawl(spark)).collect()}
    expected = {i + 1: kind for i, (_, kind) in enumerate(CRAWL) if kind}
    assert {k: r["kind"] for k, r in got.items()} == expected
    assert got[1]["text"] == "café 😀" and got[1]["user_id"] == 9 and got[1]["screen_name"] == "u"
    assert got[4]["id"] is None and got[4]["text"] is None


def test_quarantine_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in quarantine_lines(crawl(spark)).collect()}
    assert got == {2: "no_text", 3: "no_text", 4: "no_text", 5: "no_text", 6: "malformed", 7: "malformed",
                   8: "malformed", 9: "malformed", 10: "malformed", 11: "malformed", 12: "malformed"}


def test_tagged_lines(spark):
    rows = [
        ("tagged/2015-07-01-n000.txt", 1, '{"text": "hi \\u2764", "label": "1", "emoji": ["\\u2764"]}'),
        ("tagged/2015-07-01-n000.txt", 2, '{"text": "no label"}'),
        ("tagged/2015-07-01-n000.txt", 3, '{"label": "1"}'),
        ("tagged/2015-07-01-n000.txt", 4, '{"text": "cut'),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_tagged_lines(df).collect()}
    assert set(got) == {1, 2}
    assert got[1]["batch"] == "2015-07-01-n000" and got[1]["text"] == "hi ❤" and got[1]["emoji"] == ["❤"]
    assert got[2]["label"] is None and got[2]["emoji"] == []


def test_instance_lines(spark):
    rows = [("indexed/b.indexed", 1, "b-1 pos 1 2 2"), ("indexed/b.indexed", 2, "b-2 neg "), ("indexed/b.indexed", 3, "b-3 neg 0")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["doc_id"]: (r["label"], r["features"]) for r in fm.parse_instance_lines(df).collect()}
    assert got == {"b-1": (1, [1, 2, 2]), "b-2": (0, []), "b-3": (0, [0])}


def test_model_and_prediction_lines(spark):
    m = spark.createDataFrame([("models/r1/part-00003", 1, "(7,1.0E-4)"), ("models/r1/part-00000", 1, "(8,-0.0)")],
                              "file_name string, line_no bigint, line string")
    got = {r["feature"]: (r["run"], r["weight"]) for r in fm.parse_model_lines(m).collect()}
    assert got == {7: ("r1", pytest.approx(1e-4)), 8: ("r1", 0.0)}
    p = spark.createDataFrame([("predictions/r2/part-00001", 1, "(2014-08-16-n000-8,pos,-1.5E-5,neg)")],
                              "file_name string, line_no bigint, line string")
    r = fm.parse_prediction_lines(p).first()
    assert (r["run"], r["doc_id"], r["gold"], r["score"], r["predicted"]) == ("r2", "2014-08-16-n000-8", 1, -1.5e-5, 0)


def test_round_trips(spark, scratch):
    model = spark.createDataFrame([(1, 1e-4), (2, -0.0123), (3, 0.0)], "feature int, weight double")
    fm.write_model(model, f"{scratch}/model")
    assert sorted(fm.read_model(spark, f"{scratch}/model").collect()) == sorted(model.collect())
    pred = spark.createDataFrame([("d-1", 1, 0.25, 1), ("d-2", 0, -0.0, 0)], "doc_id string, gold int, score double, prediction int")
    fm.write_predictions(pred, f"{scratch}/pred")
    back = {r["doc_id"]: (r["gold"], r["score"], r["predicted"]) for r in fm.read_predictions(spark, f"{scratch}/pred").collect()}
    assert back == {"d-1": (1, 0.25, 1), "d-2": (0, 0.0, 0)}
    inst = spark.createDataFrame([("d-1", 1, [5, 5, 6]), ("d-2", 0, [])], "doc_id string, label int, features array<int>")
    fm.write_instances(inst, f"{scratch}/inst")
    back = {r["doc_id"]: (r["label"], r["features"]) for r in fm.read_instances(spark, f"{scratch}/inst").collect()}
    assert back == {"d-1": (1, [5, 5, 6]), "d-2": (0, [])}


def test_read_crawl_files_numbers_lines_across_splits(spark, scratch):
    import gzip
    import os

    from moodspark.sources.crawl import read_crawl_files

    folder = os.path.join(scratch, "crawl")
    os.makedirs(folder)
    # Made-up crawl lines for the test; one plain file large enough to be split, one gzip file.
    plain = [f'{{"id": {i}, "text": "line {i} {"x" * (i % 37)}"}}' for i in range(1, 4001)]
    zipped = [f'{{"id": {i}}}' for i in range(1, 301)]
    with open(os.path.join(folder, "feed.2015-07-01-13.json"), "w") as f:
        f.write("\n".join(plain) + "\n")
    with gzip.open(os.path.join(folder, "feed.2015-07-01-14.json.gz"), "wt") as f:
        f.write("\n".join(zipped) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_crawl_files(spark, folder)
        got = {(r["file_name"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("feed.2015-07-01-13.json", i + 1): line for i, line in enumerate(plain)}
    expected.update({("feed.2015-07-01-14.json.gz", i + 1): line for i, line in enumerate(zipped)})
    assert got == expected
