"""Tokenizers over text lines.

Characters are Unicode code points: an emoji outside the basic plane is one
character, a combining mark is separate from its base, and nothing is
normalized, trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of whitespace tokens: runs of characters with the Unicode
# White_Space property (tab, '\r', no-break space, ideographic space, ...).
WHITESPACE_RUN = r"[\p{IsWhite_Space}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def characters(value: Column | str) -> Column:
    """The code points of a line as an array; an empty line gives ``['']``."""
    v = _col(value)
    return F.when(v == "", F.array(F.lit(""))).otherwise(F.split(v, "", -1))


def whitespace_tokens(value: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; blank lines give ``[]``."""
    return F.filter(F.split(_col(value), WHITESPACE_RUN, -1), lambda t: t != "")


def tokens(value: Column | str, pattern: str = "") -> Column:
    """Split a line on a regular expression; the default empty pattern yields characters.

    An empty line gives one empty token either way.
    """
    if pattern == "":
        return characters(value)
    v = _col(value)
    return F.when(v == "", F.array(F.lit(""))).otherwise(F.split(v, pattern, -1))
