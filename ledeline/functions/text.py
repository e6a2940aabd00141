"""Tokenization, whitespace and letter case expressions for headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    try_divide,
    upper,
)

_WHITESPACE = " \t\r\n"


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters and numbers, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of spaces, tabs and line breaks into a single space, then trim."""
    return trim(regexp_replace(text, f"[{_WHITESPACE}]+", " "))


def has_no_lowercase(text: Column) -> Column:
    """Return whether the text equals its uppercase form. Also true for text without letters."""
    return text == upper(text)


def is_all_caps(text: Column) -> Column:
    """Return whether the text has uppercase letters and no lowercase letters."""
    return has_no_lowercase(text) & (text != lower(text))


def upper_share(text: Column) -> Column:
    """Return the edit distance between the text and its lowercase form, divided by its length; null for empty text.

    A changed character never occurs in the lowercase form, so it costs one edit, as does each character added by
    lowercasing. No other edits are needed, so counting these is exact, and linear whereas ``levenshtein`` is quadratic.
    """
    lowered = lower(text)
    n_changed = length(call_function("translate", text, lowered, lit("")))
    return try_divide(n_changed + length(lowered) - length(text), length(text))
