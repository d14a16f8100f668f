"""Post tokenizing and token typing, as corpus-wide jobs.

Tokens come from one Java regex that keeps links, emails, emoticons,
handles, hashtags and phone numbers whole, then numbers and times, words, and
runs of one sign.  ``posexplode`` turns them into one row per
token; typing is a chain of ``rlike`` tests, first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodspark.functions.text import EMAIL_PATTERN, HASHTAG_PATTERN, PHONE_PATTERN, USER_PATTERN, decode_entities, squeeze_runs

URL_TOKEN = r"https?://\S+|www\.\S+"

# Emoticons stand apart from letters and digits on both sides, so they never split a word or a time.
_FACE = r"[:;=]['’]?[\-\x{2011}^]?[)(\[\]DPpOo/|\\*3]+"  # eyes first, with or without a nose
_TURNED = r"[)(\[\]]+[\-\x{2011}^]?[:;=]"  # mouth first
_OTHER = r"[xX]D+|</?3+|\([\^TQ;][._]?[\^TQ;]\)|[\^TQ;][._][\^TQ;]|\^\^"
EMOTICON_PATTERN = rf"(?<![\p{{L}}\p{{N}}])(?:{_FACE}|{_TURNED}|{_OTHER})(?![\p{{L}}\p{{N}}])"
EMOJI_TOKEN = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}]\x{FE0F}?"

# Digits keep their separators and what is glued to them: 8:30, 1,000.5, 8/10, 8pm, 50%.
NUMBER_TOKEN = r"\p{N}+(?:[.,:/]\p{N}+)*(?:%|[\p{L}\p{M}]+)?"
# Letters with inner apostrophes and hyphens: don't, follow-up.
WORD_TOKEN = r"[\p{L}_][\p{L}\p{M}\p{N}_]*(?:['’\-][\p{L}\p{N}][\p{L}\p{M}\p{N}_]*)*"
# One sign, as often as it repeats: ?, !!!, ...
SIGN_TOKEN = r"(?<sign>[^\s\p{L}\p{N}])\k<sign>*"

TOKEN_PATTERN = "(?iU)" + "|".join(
    [
        URL_TOKEN,
        EMAIL_PATTERN,
        EMOTICON_PATTERN,
        EMOJI_TOKEN,
        USER_PATTERN,
        HASHTAG_PATTERN,
        rf"(?:{PHONE_PATTERN})(?![\p{{L}}\p{{N}}])",
        NUMBER_TOKEN,
        WORD_TOKEN,
        SIGN_TOKEN,
    ]
)

# English stopwords (the common NLTK list) plus 'rt' and 'via'.
STOPWORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself "
    "yourselves he him his himself she she's her hers herself it it's its itself they them their "
    "theirs themselves what which who whom this that that'll these those am is are was were be been "
    "being have has had having do does did doing a an the and but if or because as until while of at "
    "by for with about against between into through during before after above below to from up down "
    "in out on off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will just don "
    "don't should should've now d ll m o re ve y ain aren aren't couldn couldn't didn didn't doesn "
    "doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn "
    "needn't shan shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn wouldn't "
    "rt via"
).split()

PUNCTUATION_PATTERN = r"^[!-/:-@\[-`{-~]+$"

KINDS = ("url", "user", "hashtag", "phone", "emoticon", "stopword", "punctuation", "word")


def tokenizable(text: Column) -> Column:
    """The text a tokenizer sees: references decoded, long runs squeezed."""
    return squeeze_runs(decode_entities(text))


def token_table(df: DataFrame, text: str = "text", carry: tuple[str, ...] = ("id", "file_name", "line_no")) -> DataFrame:
    """One row per token: the carried columns, ``pos`` (from 0) and ``token``."""
    tokens = F.regexp_extract_all(tokenizable(F.col(text)), F.lit(TOKEN_PATTERN), 0)
    return df.select(*carry, F.posexplode(tokens).alias("pos", "token"))


def token_kind(token: Column) -> Column:
    """Type of a token; first match wins in the order of :data:`KINDS`."""
    def anchored(p: str) -> str:
        return f"^(?iU)(?:{p})$"

    return (
        F.when(token.rlike(anchored(URL_TOKEN)) | token.rlike(anchored(EMAIL_PATTERN)), "url")
        .when(token.rlike(anchored(USER_PATTERN)), "user")
        .when(token.rlike(anchored(HASHTAG_PATTERN)), "hashtag")
        .when(token.rlike(anchored(PHONE_PATTERN)), "phone")
        .when(token.rlike(anchored(EMOTICON_PATTERN)) | token.rlike(anchored(EMOJI_TOKEN)), "emoticon")
        .when(F.lower(token).isin(STOPWORDS), "stopword")
        .when(token.rlike(PUNCTUATION_PATTERN), "punctuation")
        .otherwise("word")
    )


def tag_tokens(tokens: DataFrame) -> DataFrame:
    """Add ``kind`` to a token table."""
    return tokens.withColumn("kind", token_kind(F.col("token")))


def drop_stopwords(tokens: DataFrame, words: tuple[str, ...] | list[str] = tuple(STOPWORDS)) -> DataFrame:
    """Remove tokens whose lower-case form is a stopword."""
    return tokens.where(~F.lower(F.col("token")).isin(list(words)))
