"""Review text and rating helpers shared by the batch jobs, the model and the stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each ASCII punctuation mark (POSIX \p{Punct}), each digit, CR, tab and LF.
CLEAN_PATTERN = r"[\p{Punct}0-9\r\t\n]"

# The same rule as Spark SQL text, for the cleaning stage saved inside the model.
CLEAN_SQL = r"regexp_replace(coalesce(text, ''), '[\\p{Punct}0-9\\r\\t\\n]', ' ')"

# Separators of the word split: space, tab, LF, vertical tab, form feed, CR.
WORD_SEPARATORS = "[ \t\n\u000b\f\r]"

# Words left out of keyword lists.
STOP_WORDS = (
    "a an and are as at be been but by for from had has have i in is it its me my no not "
    "of on or our so that the there they this to was we were with you"
).split()


def clean_text(col: Column | str) -> Column:
    """Replace each punctuation mark, digit, CR, tab and LF with one space; length is unchanged."""
    text = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(text, CLEAN_PATTERN, " ")


def rating_label(stars: Column | str) -> Column:
    """1 for four stars or more, 0 below, NULL for a NULL rating (three stars is negative)."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return F.when(s >= 4, F.lit(1)).when(s < 4, F.lit(0)).cast("int")


def is_blank(text: Column | str) -> Column:
    """True for NULL text or text with no character other than white space."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | ~t.rlike(r"\S")
