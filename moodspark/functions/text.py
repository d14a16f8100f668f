"""Text-cleaning column expressions.

Every function takes and returns a string Column and compiles to built-in
Spark expressions (Java regexes, array lambdas), so cleaning stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emoji and pictographs that the cleaning step deletes: four supplementary
# blocks, then symbols that may carry a U+FE0F variation selector, then
# keycaps ('#', '*' or a digit, optional U+FE0F, then U+20E3).
EMOJI = (
    r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1F9FF}"
    r"\x{2600}-\x{27BF}\x{2B05}-\x{2B07}"
    r"\x{00A9}\x{00AE}\x{203C}\x{2049}\x{2122}\x{2139}\x{24C2}\x{2934}\x{2935}"
    r"\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}\x{3030}\x{303D}\x{3297}\x{3299}\x{1F004}\x{1F0CF}]"
)
EMOJI_PATTERN = EMOJI + r"\x{FE0F}?|[#*0-9]\x{FE0F}?\x{20E3}"

# Entities the scrub step deletes, tried in this order at each position:
# link, email, user handle, hashtag, phone number.
URL_PATTERN = r"https?://\S*"
EMAIL_PATTERN = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
USER_PATTERN = r"@\w+"
HASHTAG_PATTERN = r"#\w{2,}"
PHONE_PATTERN = r"(?:[01][-. ]?)?(?:(?:\(\d{3}\)|\d{3})[-. ]?)?\d{3}[-. ]?\d{4}"
SCRUB_PATTERN = "(?iU)" + "|".join(
    [URL_PATTERN, EMAIL_PATTERN, USER_PATTERN, HASHTAG_PATTERN, PHONE_PATTERN]
)

# Lower-case link schemes left over after scrubbing.
SCHEME_PATTERN = r"https?://"

# A run of four or more of one character that is not an ASCII letter or digit.
RUN_PATTERN = r"([^a-zA-Z0-9])\1{3,}"

# Splits a text into character references and the runs between them.
REFERENCE_PIECES = r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"

# Named references of the HTML5 list, with their semicolon, taken from the
# Python standard library's table.
NAMED_REFERENCES = {f"&{name}": text for name, text in html.entities.html5.items() if name.endswith(";")}

MAX_CODE_POINT = 0x10FFFF
SURROGATES = (0xD800, 0xDFFF)


def strip_emoji(text: Column) -> Column:
    """Delete emoji, pictographs and keycap sequences; keep everything else."""
    return F.regexp_replace(text, EMOJI_PATTERN, "")


def _byte_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def code_point_string(cp: Column) -> Column:
    """The one-character string of an integer code point, via its UTF-8 bytes."""

    def cont(shift: int) -> Column:
        return _byte_hex(F.shiftright(cp, shift).bitwiseAND(63).bitwiseOR(128))

    utf8 = (
        F.when(cp < 0x80, _byte_hex(cp))
        .when(cp < 0x800, F.concat(_byte_hex(F.shiftright(cp, 6).bitwiseOR(0xC0)), cont(0)))
        .when(
            cp < 0x10000,
            F.concat(_byte_hex(F.shiftright(cp, 12).bitwiseOR(0xE0)), cont(6), cont(0)),
        )
        .otherwise(
            F.concat(_byte_hex(F.shiftright(cp, 18).bitwiseOR(0xF0)), cont(12), cont(6), cont(0))
        )
    )
    return F.decode(F.unhex(utf8), "UTF-8")


def _valid_code_point(cp: Column) -> Column:
    return cp.between(1, MAX_CODE_POINT) & ~cp.between(*SURROGATES)


def _piece_code_point(p: Column) -> Column:
    """The code point a numeric reference names (null for other pieces; may be invalid)."""
    dec_digits = F.regexp_replace(p.substr(F.lit(3), F.length(p) - 3), "^0+", "")
    hex_digits = F.regexp_replace(p.substr(F.lit(4), F.length(p) - 4), "^0+", "")
    dec = F.when(F.length(dec_digits).between(1, 7), dec_digits.try_cast("bigint"))
    hexv = F.when(F.length(hex_digits).between(1, 6), F.conv(hex_digits, 16, 10).try_cast("bigint"))
    return F.when(p.rlike("^&#[0-9]+;$"), dec).when(p.rlike("^&#[xX][0-9a-fA-F]+;$"), hexv)


def _decode_piece(piece: Column, names: Column) -> Column:
    p, cp = piece["p"], piece["cp"]
    return (
        F.when(_valid_code_point(cp), code_point_string(cp))
        .when(p.rlike("^&[A-Za-z][A-Za-z0-9]*;$"), F.coalesce(F.try_element_at(names, p), p))
        .otherwise(p)
    )


def decode_entities(text: Column) -> Column:
    """Replace HTML character references once, left to right.

    The text is cut into references and the runs between them; each piece is
    decoded on its own and the pieces are joined again, so ``&amp;lt;``
    becomes ``&lt;`` and never ``<``.  Named references need their semicolon;
    numeric ones must name a valid code point, else they stay as written.
    Texts without ``&`` are returned as they are.  A first pass stores each
    piece's code point, so the UTF-8 encoding reads it instead of
    recomputing it for every byte.
    """
    names = F.from_json(F.lit(json.dumps(NAMED_REFERENCES)), "map<string,string>")
    pieces = F.regexp_extract_all(text, F.lit(REFERENCE_PIECES), 0)
    numbered = F.transform(pieces, lambda p: F.struct(p.alias("p"), _piece_code_point(p).alias("cp")))
    decoded = F.array_join(F.transform(numbered, lambda piece: _decode_piece(piece, names)), "")
    return F.when(F.instr(text, "&") == 0, text).otherwise(decoded)


def scrub_entities(text: Column) -> Column:
    """Delete links, emails, user handles, hashtags and phone numbers as matched spans."""
    return F.regexp_replace(text, SCRUB_PATTERN, "")


def hashtags(text: Column) -> Column:
    """The hashtags that :func:`clean_text` deletes, in order and without their sign."""
    spans = F.regexp_extract_all(decode_entities(strip_emoji(text)), F.lit(SCRUB_PATTERN), 0)
    return F.transform(F.filter(spans, lambda s: s.startswith("#")), lambda s: F.substring(s, 2, 1 << 30))


def strip_url_schemes(text: Column) -> Column:
    """Delete the exact lower-case strings 'http://' and 'https://'."""
    return F.regexp_replace(text, SCHEME_PATTERN, "")


def squeeze_runs(text: Column) -> Column:
    """Cut runs of 4+ copies of one non-alphanumeric character to 3 copies."""
    return F.regexp_replace(text, RUN_PATTERN, "$1$1$1")


def clean_text(text: Column) -> Column:
    """The full cleaning chain: emoji, entities, scrubbing, link schemes."""
    return strip_url_schemes(scrub_entities(decode_entities(strip_emoji(text))))


def code_points(text: Column) -> Column:
    """Length in Unicode code points (an emoji outside the basic plane is 1)."""
    return F.length(text)
