"""String splitting and word tokens as native column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_empty(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty piece.

    A leading, doubled or trailing separator yields an empty string piece,
    so piece positions always match the raw text.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, re.escape(sep), -1)


def word_tokens(value: Column | str) -> Column:
    """Tokens of a text line, split on single U+0020 spaces.

    Trailing spaces are dropped first, then every single space separates two
    tokens, so leading or doubled spaces give empty tokens. A value of only
    spaces has no token; an empty value has one empty token. Tabs, other
    white space, punctuation and case stay part of the words.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v, F.lit(" "))
    return (
        F.when(v.isNull(), F.lit(None))
        .when((F.length(v) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def explode_words(df, value: str = "value", word: str = "word", keep: tuple[str, ...] = ()):
    """One row per token of ``value``, keeping the listed columns beside it."""
    return df.select(*keep, F.explode(word_tokens(value)).alias(word))
