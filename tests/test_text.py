import pytest
from pyspark.sql import functions as F

from moodspark.functions import features as ft
from moodspark.functions import text as tx
from moodspark.operators.labeling import Lexicon, label_posts, match_lexicon, strip_markers


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("fish &amp; chips", "fish & chips"),
        ("&amp;lt; stays once", "&lt; stays once"),
        ("it&#39;s", "it's"),
        ("&#x1F602; and &#X1f602;", "😂 and 😂"),
        ("&#x1F602 no semicolon", "&#x1F602 no semicolon"),
        ("a&nbsp;b", "a b"),
        ("&bogus; &amp", "&bogus; &amp"),
        ("&#xD800; &#0; &#1114112;", "&#xD800; &#0; &#1114112;"),
        ("&#0065;&#x00e9;", "Aé"),
        ("no refs here", "no refs here"),
        ("&&amp;&", "&&&"),
    ],
)
def test_decode_entities(spark, value, expected):
    assert one(spark, tx.decode_entities, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("@al then @alice", " then "),
        ("mail ann@example.org now", "mail  now"),
        ("see HTTP://t.example.com/x ok", "see  ok"),
        ("call 555-123-4567 or (555) 011-2283 or 1-555-014-6883", "call  or  or "),
        ("short 555-0162 number", "short  number"),
        ("#a #ab #topic", "#a  "),
        ("Keep CASE  and   spaces!!!!", "Keep CASE  and   spaces!!!!"),
    ],
)
def test_scrub_entities(spark, value, expected):
    assert one(spark, tx.scrub_entities, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("rocket 🚀 face 😂 flag 🇩🇪", "rocket  face  flag "),
        ("keycap 1️⃣ and #⃣", "keycap  and "),
        ("sun ☀️ copy ©", "sun  copy "),
        ("lone ️ stays, digit 1 stays", "lone ️ stays, digit 1 stays"),
    ],
)
def test_strip_emoji(spark, value, expected):
    assert one(spark, tx.strip_emoji, value) == expected


def test_squeeze_runs(spark):
    assert one(spark, tx.squeeze_runs, "wow!!!!!! ...... sooooo 2222") == "wow!!! ... sooooo 2222"
    once = one(spark, tx.squeeze_runs, "??????    😂😂😂😂😂")
    assert once == "???   😂😂😂"
    assert one(spark, tx.squeeze_runs, once) == once


def test_url_schemes_lower_case_only(spark):
    assert one(spark, tx.strip_url_schemes, "a http://x https://y HTTP://z") == "a x y HTTP://z"


def test_clean_text_scrubs_decoded_hashtags(spark):
    assert one(spark, tx.clean_text, "go &#35;topic now") == "go  now"


@pytest.mark.parametrize(
    "value, drop_last, expected",
    [
        ("Good day", True, ["good", "ood ", "od d", "d da"]),
        ("Good day", False, ["good", "ood ", "od d", "d da", " day"]),
        ("a😀bcde", True, ["a😀bc", "😀bcd"]),
        ("abcd", True, []),
        ("abc", False, []),
        ("İSTANBUL ΟΔΟΣ", True, ["istanbul οδοσ"[i : i + 4] for i in range(9)]),
    ],
)
def test_char_ngrams(spark, value, drop_last, expected):
    got = one(spark, lambda c: ft.char_ngrams(ft.simple_lower(c), 4, drop_last), value)
    assert got == expected


def test_md5_feature_ids(spark):
    df = spark.createDataFrame([("good",), ("ood ",), ("café",)], "g string")
    got = [r[0] for r in df.select(ft.hash_gram(F.col("g"))).collect()]
    assert got == [194434, 707182, 587364]


# Made-up posts and a four-marker lexicon for the labelling rules.
LEX = Lexicon(positive=(" :) ", "😂"), negative=(" :(", "😭"))


def posts(spark, texts):
    rows = [(i, t, "en", "Wed Jul 01 12:00:00 +0000 2015", "feed-n000.2015-07-01-12.gz", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id bigint, text string, lang string, created_at string, file_name string, line_no bigint")


def test_label_posts_golden_cases(spark):
    texts = [
        "what a lovely morning :) today",
        "what a lovely morning today :)",
        "missed the last train home :(",
        "good news :) and bad news :(",
        "so sad :(",
        "@some_user #topic so sad :(",
        "fish &amp; chips for dinner🚀😂",
    ]
    got = {r["id"]: (r["label"], r["text"]) for r in label_posts(posts(spark, texts), LEX).collect()}
    assert got == {
        0: (1, "what a lovely morningtoday"),
        2: (0, "missed the last train home"),
        6: (1, "fish & chips for dinner"),
    }


def test_overlapping_markers_and_residue(spark):
    lex = Lexicon(positive=(" :))", " :)", " :))"), negative=())
    df = strip_markers(posts(spark, ["ok :)) fine"]), lex).first()
    assert df["pos_markers"] == [" :))", " :)", " :))"]
    assert df["pos_stripped"] == "ok fine"


def test_match_is_case_sensitive(spark):
    lex = Lexicon(positive=(" :P",), negative=())
    row = match_lexicon(posts(spark, ["tongue :p out"]), lex).first()
    assert row["pos_markers"] == []
