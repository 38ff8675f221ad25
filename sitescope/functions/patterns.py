"""The search's category pattern rule.

A term matches a category list when the list contains the term as a LIKE pattern,
ignoring case: ``%`` is any run of characters, ``_`` any one character, and every
other character, backslash included, stands for itself. NULL on either side never
matches; the empty term matches any non-NULL list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(term: Column) -> Column:
    """The LIKE pattern for ``term``: backslashes doubled so they are literal, wrapped in ``%``."""
    literal_backslashes = F.regexp_replace(F.lower(term), r"\\", r"\\\\")
    return F.concat(F.lit("%"), literal_backslashes, F.lit("%"))


def category_matches(categories: Column, term: Column) -> Column:
    """Case-insensitive substring pattern match of ``term`` in ``categories``."""
    return F.like(F.lower(categories), like_pattern(term))


#: Index keys for terms without a literal character. Each list carries one of them, by its hash, so that such
#: terms meet the lists in many tasks; they are longer than any substring in the index.
OPEN_KEYS = [f"any {i}" for i in range(64)]


def probe_keys(term: Column, width: int = 3) -> Column:
    """Index keys of which every list matching ``term`` contains exactly one.

    Usually that is the first ``width`` characters (fewer when the run is shorter) of the
    term's longest literal run, the pieces between ``%`` and ``_``, lower-cased. A term
    with no literal character at all gets ``OPEN_KEYS``.
    """
    pieces = F.split(F.lower(term), "[%_]", -1)
    longest = F.aggregate(
        pieces, F.lit(""), lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc)
    )
    return F.when(longest == "", F.array(*map(F.lit, OPEN_KEYS))).otherwise(F.array(F.substring(longest, 1, width)))


def text_keys(text: Column, width: int = 3) -> Column:
    """Distinct lower-cased substrings of ``text`` of 1 to ``width`` characters, and one of ``OPEN_KEYS``."""
    low = F.lower(text)
    n = F.length(low)
    empty = F.array().cast("array<string>")

    def substrings(w: int) -> Column:
        starts = F.sequence(F.lit(1), n - (w - 1))
        return F.when(n >= w, F.transform(starts, lambda i: low.substr(i, F.lit(w)))).otherwise(empty)

    open_key = F.concat(F.lit("any "), F.pmod(F.xxhash64(text), F.lit(len(OPEN_KEYS))).cast("string"))
    return F.array_distinct(F.concat(F.array(open_key), *[substrings(w) for w in range(1, width + 1)]))
