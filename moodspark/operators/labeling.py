"""Weak labels from an emoticon lexicon.

The lexicon is a small table ``(marker, polarity, ord)``.  It is read once
when the plan is built and becomes two literal arrays inside the plan, so
matching is a per-row array filter with no join and no shuffle.  A lexicon is
a list of markers kept by hand, not data that grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodspark.functions.columns import with_columns_once
from moodspark.functions.keys import crawl_batch
from moodspark.functions.text import EMOJI, code_points, decode_entities, scrub_entities, strip_emoji, strip_url_schemes
from moodspark.operators.posts import MIN_LENGTH, is_complete, is_language

POSITIVE = "pos"
NEGATIVE = "neg"


@dataclass(frozen=True)
class Lexicon:
    """Markers of each polarity in ``ord`` order (a marker may repeat)."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Lexicon":
        rows = table.select("marker", "polarity", "ord").collect()
        ordered = sorted(rows, key=lambda r: (r["polarity"], r["ord"]))
        return cls(
            positive=tuple(r["marker"] for r in ordered if r["polarity"] == POSITIVE),
            negative=tuple(r["marker"] for r in ordered if r["polarity"] == NEGATIVE),
        )

    def markers(self, polarity: str) -> tuple[str, ...]:
        return self.positive if polarity == POSITIVE else self.negative


def _literal(markers: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(m) for m in markers]).cast("array<string>")


def matched(text: Column, markers: tuple[str, ...]) -> Column:
    """The markers found in ``text`` as case-sensitive substrings, in lexicon order."""
    return F.filter(_literal(markers), lambda m: F.instr(text, m) > 0)


def strip(text: Column, markers: Column) -> Column:
    """Delete every occurrence of each marker in turn from a running copy."""
    return F.aggregate(markers, text, lambda acc, m: F.replace(acc, m, F.lit("")))


def match_lexicon(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``pos_markers`` and ``neg_markers``: the markers each text contains."""
    return with_columns_once(
        df,
        {
            "pos_markers": matched(F.col(text), lexicon.positive),
            "neg_markers": matched(F.col(text), lexicon.negative),
        },
    )


def strip_markers(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``pos_stripped`` and ``neg_stripped``: the text without that polarity's matched markers."""
    m = match_lexicon(df, lexicon, text)
    return m.withColumns(
        {
            "pos_stripped": strip(F.col(text), F.col("pos_markers")),
            "neg_stripped": strip(F.col(text), F.col("neg_markers")),
        }
    )


def polarity_label(pos: Column, neg: Column) -> Column:
    """1 for only positive matches, 0 for only negative; null for both or neither."""
    has_pos = F.size(pos) > 0
    has_neg = F.size(neg) > 0
    return F.when(has_pos & ~has_neg, 1).when(has_neg & ~has_pos, 0).cast("int")


def weak_label(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Rows matching exactly one polarity, with ``label`` 1 or 0 and the matched ``markers``."""
    m = match_lexicon(df, lexicon, text)
    label = polarity_label(F.col("pos_markers"), F.col("neg_markers"))
    return (
        m.withColumn("label", label)
        .where(F.col("label").isNotNull())
        .withColumn("markers", F.when(F.col("label") == 1, F.col("pos_markers")).otherwise(F.col("neg_markers")))
        .drop("pos_markers", "neg_markers")
    )


def marker_candidates(text: Column) -> Column:
    """Emoji anywhere in a text, and its short pieces between white space that are mostly signs."""

    def is_emoticon(piece: Column) -> Column:
        letters = code_points(F.regexp_replace(piece, r"[^\p{L}\p{Nd}]", ""))
        return code_points(piece).between(2, 5) & ~piece.rlike(EMOJI) & (letters < code_points(piece)) & (letters <= 2)

    emoji = F.regexp_extract_all(text, F.lit(EMOJI), 0)
    return F.array_distinct(F.concat(emoji, F.filter(F.split(text, r"\p{IsWhite_Space}+"), is_emoticon)))


def suggest_markers(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How clearly each candidate marker leans to one polarity, counted by the authors who use it.

    ``positive`` and ``negative`` count authors of labelled posts with the
    candidate, ``unmatched`` those of posts without any marker.  ``lean`` is the
    log ratio of positive to negative authors against that of all posts, and
    ``known`` tells whether the lexicon covers the candidate already.
    """
    matched_posts = match_lexicon(posts, lexicon)
    label = polarity_label(F.col("pos_markers"), F.col("neg_markers"))
    none = F.size("pos_markers") + F.size("neg_markers") == 0
    rows = matched_posts.select("user_id", label.alias("label"), none.alias("none"), marker_candidates(F.col("text")).alias("found"))

    def authors(which: Column) -> Column:
        return F.count_if(which & F.col("user_id").isNotNull())

    positive, negative = authors(F.col("label") == 1), authors(F.col("label") == 0)
    used = rows.select("user_id", "label", "none", F.explode("found").alias("candidate")).distinct()
    counts = used.groupBy("candidate").agg(positive.alias("positive"), negative.alias("negative"), authors(F.col("none")).alias("unmatched"))
    labelled = rows.select("user_id", "label").distinct()
    usual = labelled.agg(F.log((positive + 1) / (negative + 1))).scalar()
    spaced = F.concat(F.lit(" "), F.col("candidate"), F.lit(" "))
    return counts.withColumns(
        {
            "lean": F.log((F.col("positive") + 1) / (F.col("negative") + 1)) - usual,
            "known": F.size(matched(spaced, lexicon.positive + lexicon.negative)) > 0,
        }
    )


def label_posts(
    posts: DataFrame, lexicon: Lexicon, min_length: int = MIN_LENGTH, lang: str = "en", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Label complete posts in ``lang`` and clean their text.

    Keeps posts of at least ``min_length`` code points, labels them by
    marker polarity, deletes the matched markers, runs the cleaning chain
    and keeps posts still at least ``min_length`` long.  Output columns:
    ``id, file_name, line_no, batch, text, label, markers`` and the columns ``carry``.
    """
    candidates = posts.where(
        is_complete() & is_language(lang) & (code_points(F.col("text")) >= min_length)
    )
    labelled = weak_label(candidates, lexicon)
    # Each stage is added once per row; the length filter reads the result
    # instead of repeating the cleaning chain.
    stripped = with_columns_once(labelled, {"_stripped": strip_emoji(strip(F.col("text"), F.col("markers")))})
    cleaned = strip_url_schemes(scrub_entities(decode_entities(F.col("_stripped"))))
    return (
        with_columns_once(stripped, {"text": cleaned})
        .select(
            "id",
            "file_name",
            "line_no",
            crawl_batch(F.col("file_name")).alias("batch"),
            "text",
            "label",
            "markers",
            *carry,
        )
        .where(code_points(F.col("text")) >= min_length)
    )
