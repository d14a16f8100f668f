"""Columns evaluated once per row, whatever reads them later."""

from pyspark.sql import functions as F

from moodspark.functions.columns import with_columns_once


def test_keeps_every_row_and_column(spark):
    rows = [("a", 1), ("a", 1), (None, 2), ("ccc", None)]
    df = spark.createDataFrame(rows, "s string, n int")
    out = with_columns_once(df, {"up": F.upper("s"), "n": F.col("n") * 10})
    assert out.columns == ["s", "up", "n"]
    got = sorted(out.collect(), key=repr)
    expected = sorted([("a", "A", 10), ("a", "A", 10), (None, None, 20), ("ccc", "CCC", None)], key=repr)
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_filters_do_not_repeat_the_expression(spark):
    df = spark.createDataFrame([("x1",), ("yy2",)], "s string")
    costly = F.regexp_replace(F.col("s"), "[0-9]", "")
    out = with_columns_once(df, {"t": costly}).where((F.length("t") > 1) & (F.col("t") != "zz"))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert [r["t"] for r in out.collect()] == ["yy"]
