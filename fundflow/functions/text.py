"""Tokenising and normalising headline text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tokens are maximal runs of ASCII letters, ASCII digits and underscore; every
#: other character, accented and CJK letters included, separates tokens.
TOKEN_SEPARATOR = "[^A-Za-z0-9_]+"

#: Shortest token that is kept.
MIN_TOKEN_LENGTH = 2


def raw_tokens(c: Column | str) -> Column:
    """Lower-case the text and split it into tokens (empty strings included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(F.lower(c), TOKEN_SEPARATOR, -1)


def is_candidate_word(w: Column) -> Column:
    """A token long enough and free of digits; stop words are removed separately."""
    return (F.length(w) >= MIN_TOKEN_LENGTH) & ~w.rlike("[0-9]")


#: A whole token of at least two characters with no digit: a run of ASCII
#: letters and underscores not touching any other token character.
CANDIDATE_WORD = r"(?<![A-Za-z0-9_])[A-Za-z_]{2,}(?![A-Za-z0-9_])"


def candidate_words(c: Column | str) -> Column:
    """The lower-cased tokens that pass the length and digit rules, in text order.

    Equal to ``filter(raw_tokens(c), is_candidate_word)`` but found by one
    regex scan, without materialising the digit and one-letter tokens.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(c), F.lit(CANDIDATE_WORD), 0)


def kept_tokens(c: Column | str, stop_words: list[str]) -> Column:
    """The tokens word counts keep, in text order, as an array.

    ``stop_words`` is the normalised, size-checked stop list (see
    ``fundflow.plans.news.stop_set``); it travels inside the plan to every task.
    """
    # A literal IN list of more than a few values is evaluated with a hash set.
    return F.filter(candidate_words(c), lambda w: ~w.isin(stop_words))


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` only removes spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "^[ \t]+|[ \t]+$", "")
