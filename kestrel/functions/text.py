"""Text column expressions: words, sentences, literal replace and split.

Words are maximal runs of Unicode letters, digits and ``_`` in lower-cased
text. Java's ``\\w`` is ASCII-only, so the class is spelled out with Unicode
properties; apostrophes and hyphens separate words ("Don't re-use" gives
don, t, re, use).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word characters: letters, digits (decimal and other numerals), underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Sentence boundaries: after '.', '!' or '?' followed by white space or the
# end of the text, and at every line break.
SENTENCE_BREAK = r"(?U)(?<=[.!?])(?=\s|$)|\r\n|\r|\n"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokenize(col: str | Column) -> Column:
    """Array of the lower-cased Unicode words of a text column."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(WORD_PATTERN), 0)


def sentences(col: str | Column) -> Column:
    """Array of trimmed, non-empty sentences of a text column."""
    pieces = F.split(_c(col), SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: F.length(s) > 0)


def replace_literal(col: str | Column, old: str, new: str) -> Column:
    """Replace every non-overlapping occurrence of ``old``, left to right."""
    return F.replace(_c(col), F.lit(old), F.lit(new))


def split_literal(col: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces.

    ``F.split`` takes a regular expression, so the separator is quoted.
    """
    return F.split(_c(col), re.escape(sep), -1)
