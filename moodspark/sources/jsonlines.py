"""Strict decoding of JSON-lines text columns.

A line is accepted when it holds exactly one JSON object, surrounding
whitespace allowed.  Spark's JSON parsers read the first value of a string
and ignore whatever follows it, so the line is parsed wrapped in an array:
``[line]`` must be an array of exactly one item, and that item an object.
Trailing content then either breaks the array or adds a second item, except
when it starts with ``]`` (it closes the wrapper early).  Lines that contain
a ``]`` are therefore also parsed as ``{"v":line}``, which such content
breaks.  Both parses are Spark's own VARIANT parser; typed fields are read
from the decoded VARIANT by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodspark.functions.columns import with_columns_once

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_object(line: Column) -> Column:
    """The line's JSON object as a VARIANT, or null unless it is exactly one object."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.variant_get(wrapped, "$[1]", "variant")
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    ok = (
        F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
        & second.isNull()
        & F.when(F.instr(line, "]") == 0, F.lit(True)).otherwise(as_member.isNotNull())
    )
    return F.when(ok, first)


def with_object(df: DataFrame, line: str = "line", out: str = "_obj") -> DataFrame:
    """``df`` plus ``out``: the line's JSON object as in :func:`parse_object`.

    Each parse runs once per row: the two parses are added first, the test
    and the object are derived from them next, and neither step is copied
    into the filters that read ``out`` later.
    """
    text = F.col(line)
    parsed = with_columns_once(
        df,
        {
            "_wrapped": F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))),
            "_member_ok": F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
                F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
            ),
        },
    )
    first = F.variant_get(F.col("_wrapped"), "$[0]", "variant")
    second = F.variant_get(F.col("_wrapped"), "$[1]", "variant")
    ok = (
        F.coalesce(F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
        & second.isNull()
        & F.col("_member_ok")
    )
    return with_columns_once(parsed, {out: F.when(ok, first)}).drop("_wrapped", "_member_ok")


def has_key(obj: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (JSON null included)."""
    return F.variant_get(obj, f"$.{key}", "variant").isNotNull()


def string_field(obj: Column, path: str) -> Column:
    """The JSON string at ``path``; null when absent, JSON null or not a string."""
    v = F.variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def integer_field(obj: Column, path: str) -> Column:
    """The JSON integer at ``path`` as a bigint; null when absent or of another type."""
    v = F.variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(v).isin(_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def string_array_field(obj: Column, path: str) -> Column:
    """The JSON array of strings at ``path``; an empty array when absent."""
    arr = F.try_variant_get(obj, path, "array<string>")
    return F.coalesce(arr, F.array().cast("array<string>"))
