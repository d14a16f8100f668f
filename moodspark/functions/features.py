"""Feature column expressions: lower-casing, character n-grams, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_N = 4
DEFAULT_DIM = 1_000_000
HASHERS = ("md5", "xxhash64")

# Code points whose Java full lower-case mapping differs from the simple
# Unicode mapping: dotted capital I and capital sigma (final-sigma rule).
_SIMPLE_LOWER_FROM = "İΣ"
_SIMPLE_LOWER_TO = "iσ"


def simple_lower(text: Column) -> Column:
    """Lower-case each code point with the simple (one-to-one) Unicode mapping."""
    return F.lower(F.translate(text, _SIMPLE_LOWER_FROM, _SIMPLE_LOWER_TO))


def char_ngrams(text: Column, n: int = DEFAULT_N, drop_last: bool = True) -> Column:
    """Windows of ``n`` consecutive code points, in order, repeats kept.

    With ``drop_last`` the window that ends at the last code point is skipped,
    so a text of length L gives L - n grams (none when L <= n).  A look-ahead
    regex makes all windows in one pass; the consuming ``.`` keeps surrogate
    pairs whole.
    """
    tail = "." if drop_last else ""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}){tail})."), 1)


def hash_gram(gram: Column, dim: int = DEFAULT_DIM, hasher: str = "md5") -> Column:
    """Feature id of one gram in ``[0, dim)``.

    ``md5``: the integer value of the first 8 hex digits of the MD5 of the
    gram's UTF-8 bytes, modulo ``dim`` ('good' gives 194434).  ``xxhash64``
    is faster and equally stable across runs.
    """
    if hasher == "md5":
        return (F.conv(F.substring(F.md5(gram), 1, 8), 16, 10).cast("bigint") % dim).cast("int")
    if hasher == "xxhash64":
        return F.pmod(F.xxhash64(gram), F.lit(dim)).cast("int")
    raise ValueError(f"hasher must be one of {HASHERS}")


def hash_features(grams: Column, dim: int = DEFAULT_DIM, hasher: str = "md5") -> Column:
    """Map every gram of an array to its feature id, keeping order and repeats."""
    return F.transform(grams, lambda g: hash_gram(g, dim, hasher))


def featurize(
    text: Column, n: int = DEFAULT_N, dim: int = DEFAULT_DIM, hasher: str = "md5", drop_last: bool = True
) -> Column:
    """Text to hashed character n-gram features: lower-case, window, hash."""
    return hash_features(char_ngrams(simple_lower(text), n, drop_last), dim, hasher)
