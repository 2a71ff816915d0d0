"""Split text into fragments and merge fragments into sentences.

Both steps expect text with collapsed whitespace. Such text contains no newlines, so a newline can
safely be used as the internal fragment delimiter.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    trim,
)

MIN_SENTENCE_WORDS = 11

# Characters that can be part of a word or an address. Patterns that discard letters never match
# adjacent to one of these.
_WORD_CHAR = r"[\p{L}\p{M}\p{N}_'’@/-]"


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!{_WORD_CHAR})(?:{pattern})(?!{_WORD_CHAR})"


def _parenthetical_pattern(opening: str, closing: str) -> str:
    """Match plain words between two delimiters. Spans with other symbols may be code or a URL."""
    return _whole_word_pattern(
        rf"\{opening}[\p{{L}}\p{{N}}][\p{{L}}\p{{M}}\p{{N}} ,.!?]*+\{closing}"
    )


# Boundary patterns in Java regex syntax. The matched text is discarded.
TERMINAL_BOUNDARIES = (r"[.!?]",)
FULL_BOUNDARIES = (
    # A list marker is delimited by spaces. A number followed by only a period could also end a
    # sentence, so it matches only at the start, after punctuation, or before a lowercase word.
    r"(?<![^ ])-?(?:(?:\p{Ll}|[ivx]{2,4}|[0-9]{1,2})\.?\)|[0-9]{1,2}\.(?= \p{Ll}))(?![^ ])",
    r"(?:\A|(?<=[.:;!?] ))-?[0-9]{1,2}\.(?= )",
    # An abbreviation is a whole word of single letters and periods, such as 'e.g' or 'p.m'.
    _whole_word_pattern(r"(?<!\.)\p{L}(?:\.\p{L})++"),
    *(
        _parenthetical_pattern(*delimiters)
        for delimiters in ("()", "[]", '""', "“”", "''")
    ),
    # '!' and '?' end a fragment unless they occur mid-word, as in a URL.
    r"""(?<![!?])[!?]++(?![^ ,'"’”)\]])""",
    # Any run of periods, which covers numbers, initials, coordinates and ellipses.
    r"\.++",
)
NAMED_BOUNDARIES = {"terminal": TERMINAL_BOUNDARIES, "full": FULL_BOUNDARIES}

Boundaries = str | Sequence[str]


def boundary_pattern(bounds: Boundaries) -> str:
    """Combine a named set or a list of patterns into one regex.

    The leftmost match takes precedence, then the first pattern listed.
    """
    patterns = NAMED_BOUNDARIES.get(bounds) if isinstance(bounds, str) else bounds
    if not patterns:
        raise ValueError(
            f"bounds must be one of {list(NAMED_BOUNDARIES)} or a list of patterns"
        )
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def split_fragments(text: Column, bounds: Boundaries) -> Column:
    """Split the text at boundaries into trimmed, non-empty fragments."""
    # regexp_replace compiles its pattern once per task; split would do so for every row.
    fragments = split(regexp_replace(text, boundary_pattern(bounds), "\n"), "\n")
    return array_remove(transform(fragments, lambda fragment: trim(fragment)), "")


def merge_fragments(fragments: Column, min_words: int = MIN_SENTENCE_WORDS) -> Column:
    """Join fragments with '. ', left to right, until each sentence has `min_words` words.

    Leftover fragments are appended to the last sentence, or form the only one. A non-backtracking
    regex does this in a single pass, regardless of text length.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    word = r"[^ \n]++"
    next_words = rf"(?:[ \n]{word}){{0,{min_words - 1}}}+"
    rest_of_fragment = r"[^\n]*+"
    sentence_pattern = rf"{word}{next_words}{rest_of_fragment}(?:{next_words}\z)?"
    matches = regexp_extract_all(array_join(fragments, "\n"), lit(sentence_pattern), 0)
    return transform(
        matches, lambda text: rtrim(replace(text, lit("\n"), lit(". ")), lit(". "))
    )
