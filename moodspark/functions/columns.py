"""Adding costly columns that later steps read many times.

The optimizer moves a filter below the projection that defines the columns
it reads, substituting each column's expression into the predicate.  For a
JSON parse or a chain of regular expressions read by several predicates,
that evaluates the expression several times per row, and filter code gets no
common-subexpression elimination.  Columns produced by a generator are not
substituted: a predicate on them stays above the generator.  ``inline`` over
a one-element array adds the columns and keeps every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row whatever reads it later."""
    keep = [c for c in df.columns if c not in columns]
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
