"""Text expressions shared by document chunking, alias matching and reports.

All of them are built from Spark's regular-expression functions so they run
in the JVM. Java's `\\s` and `\\w` are ASCII-only, so Unicode classes are
spelled out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, plus the ASCII separators that Python also treats as space.
WS = "[\\p{IsWhite_Space}\\x1c-\\x1f]"
# Line breaks recognised when a text is split into lines.
LINE_BREAK = "\\r\\n|[\\n\\r\\x0b\\x0c\\x1c-\\x1e\\x85\\u2028\\u2029]"
# A word character: Unicode letter, digit or underscore.
WORD_CHAR = "[\\p{L}\\p{N}_]"
# Characters kept by normalize_text; everything else becomes a space.
NORMALIZE_KEEP = "a-z0-9áéíóúüñç "


def squash_whitespace(c: Column) -> Column:
    """Collapse runs of white space to one space and trim."""
    return strip_whitespace(F.regexp_replace(c, f"{WS}+", " "))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim strips spaces only)."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def split_lines(c: Column) -> Column:
    """Split a text into lines at any line break (CRLF counts once)."""
    return F.split(c, LINE_BREAK)


def normalize_text(c: Column) -> Column:
    """Null as ''; lower-case; other characters to spaces; single spaces; trimmed."""
    lowered = F.lower(F.coalesce(c, F.lit("")))
    spaced = F.regexp_replace(lowered, f"[^{NORMALIZE_KEEP}]+", " ")
    return F.trim(F.regexp_replace(spaced, " +", " "))


def contains_phrase(text: Column, phrase: Column) -> Column:
    """True when `phrase` occurs in `text` with no a-z or 0-9 right before or after it.

    Both sides are expected to be normalized (no regex metacharacters can
    appear), and the phrase is quoted literally in any case. An empty phrase
    never matches.
    """
    pattern = F.concat(F.lit("(^|[^a-z0-9])\\Q"), phrase, F.lit("\\E([^a-z0-9]|$)"))
    return (F.length(phrase) > 0) & F.coalesce(F.regexp_like(text, pattern), F.lit(False))


def title_from_stem(stem: Column) -> Column:
    """A display title from a file stem: underscores as spaces, each word capitalised."""
    return F.initcap(F.regexp_replace(F.coalesce(stem, F.lit("")), "_", " "))


def is_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value; false for null.

    The parser stops behind the first value, so the text is read inside an
    array and inside an object: what follows a value breaks one of the two.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()
