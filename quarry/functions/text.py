r"""Splitting and tokenising text columns with built-in expressions.

Java's ``String.split`` drops trailing empty pieces, while ``F.split`` keeps
them.  End anchors are ``\z``: in Java regular expressions ``$`` also matches
just before a final line break, which would strip separators that are not
at the very end.  The helpers below strip trailing separators first so that line and
word splitting behaves like the former: leading and inner empty pieces stay,
trailing ones go, and a value made only of separators yields no pieces.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as used for sentence and token boundaries: the Unicode White_Space
# characters (ASCII tab to carriage return, next line, and the separators).
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x85\p{Z}"
# A word token is a maximal run of letters, decimal digits and underscore; any
# other single non-whitespace character is a token on its own.
WORD_TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_" + WHITESPACE_CLASS + "]"
# A sentence ends after '.', '!' or '?' followed by one whitespace character.
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])[" + WHITESPACE_CLASS + "]"
# Single whitespace characters as Java's \s defines them.
JAVA_WHITESPACE = r"\s"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c, sep: str) -> Column:
    """Remove every trailing repetition of the literal separator ``sep``."""
    return F.regexp_replace(_col(c), "(?:" + re.escape(sep) + r")+\z", "")


def split_keep_inner(c, sep: str) -> Column:
    """Split at a literal separator, dropping trailing empty pieces.

    Null stays null; an empty value or one made only of separators gives an
    empty array.
    """
    stripped = strip_trailing(c, sep)
    return F.when(stripped.isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep)))


def space_words(c) -> Column:
    """Words of a post: split at each single space, trailing pieces dropped.

    Null, empty and all-space values give an empty array, so exploding them
    yields no words.
    """
    return F.coalesce(split_keep_inner(c, " "), F.array().cast("array<string>"))


def lower_whitespace_tokens(c) -> Column:
    """Lower-case, then split at every single whitespace character.

    Leading and inner empty tokens stay; trailing ones are dropped; null stays
    null.  This is the tokenisation of ``pyspark.ml.feature.Tokenizer``.
    """
    lowered = F.lower(_col(c))
    stripped = F.regexp_replace(lowered, JAVA_WHITESPACE + r"+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, JAVA_WHITESPACE))


def lower_words(c) -> Column:
    """Lower-case words split at runs of whitespace, with no empty words."""
    pieces = F.split(F.lower(_col(c)), JAVA_WHITESPACE + "+")
    return F.filter(F.coalesce(pieces, F.array().cast("array<string>")), lambda w: w != "")


def sentence_tokens(c) -> Column:
    """Array of sentences, each an array of word tokens; empty sentences dropped."""
    sentences = F.split(_col(c), SENTENCE_BREAK_PATTERN)
    tokens = F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(WORD_TOKEN_PATTERN), 0))
    return F.filter(tokens, lambda t: F.size(t) > 0)
