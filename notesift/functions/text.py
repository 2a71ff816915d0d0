"""Whitespace normalization and tokenization.

Whitespace is Unicode White_Space plus the separators U+001C to U+001F. It delimits *words*.
*Tokens* are the runs of letters and numbers in the lowercased text.
"""

import itertools
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
)

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

_WHITESPACE_CHARS = r"\p{Z}\t-\r\x1c-\x1f\x85"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""
    # Excluding printable ASCII first skips the expensive character class for most characters.
    normalized = regexp_replace(text, f"[^ -~](?<=[{_WHITESPACE_CHARS}])", " ")
    return trim(regexp_replace(normalized, "  +", " "))


def has_min_words(text: Column, count: int) -> Column:
    """Check whether the text has at least `count` words."""
    return text.rlike(
        rf"\A(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{{count}}}"
    )


def tokens(text: Column) -> Column:
    """Tokenize the text, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def phrase_tokens(phrase: str) -> list[str]:
    """Tokenize a rule phrase in Python, the same way `tokens` tokenizes a column."""
    runs = itertools.groupby(
        phrase.lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_token, run in runs if is_token]


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, or return null if the text is not one."""
    return regexp_extract(text, r"\A\s*+([+-]?[0-9]++)\s*+\z", 1).try_cast("bigint")
