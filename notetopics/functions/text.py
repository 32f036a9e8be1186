"""Column functions that clean note text into tokens.

Everything here is a plain Spark SQL expression, so it runs inside
whole-stage code generation on the executors and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest token kept by the topic jobs, counted in Unicode code points.
MIN_TOKEN_LENGTH = 5

# Tokens are maximal runs of Unicode letters (general category L); this is what lies between.
NON_LETTER_RUN = r"\P{L}+"

# Any run of carriage returns and line feeds, in any mix.
LINE_BREAK_RUN = r"[\r\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_newlines(text: Column | str) -> Column:
    """Replace each maximal run of CR and LF characters with one space.

    Nothing else changes; NULL stays NULL and empty stays empty.
    """
    return F.regexp_replace(_col(text), LINE_BREAK_RUN, " ")


def tokenize(text: Column | str) -> Column:
    """Lower-case with full Unicode rules and split into runs of letters.

    Digits, punctuation, apostrophes, hyphens, combining marks and white
    space all separate words. NULL text gives an empty array, never NULL.
    """
    tokens = F.array_remove(F.split(F.lower(_col(text)), NON_LETTER_RUN), "")
    return F.coalesce(tokens, F.array().cast("array<string>"))


def filter_short_tokens(tokens: Column | str, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Keep tokens of at least ``min_len`` code points, in order with repeats."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= F.lit(min_len))


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop every token equal to a stop word; order and repeats of the rest stay.

    ``stopwords`` must already be lower-cased the way :func:`tokenize`
    lower-cases text (see ``sources.stopwords``); tokens are lower case, so
    the comparison ignores case. More than a handful of words become a hash
    set (``InSet``) in the plan.
    """
    words = sorted({w for w in stopwords if w is not None})
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def clean_tokens(text: Column | str, stopwords: Iterable[str],
                 min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Flatten, tokenize, keep long tokens and remove stop words.

    Flattening line breaks first changes no token, as breaks are not
    letters, so it is skipped here.
    """
    return remove_stopwords(filter_short_tokens(tokenize(text), min_len), stopwords)
