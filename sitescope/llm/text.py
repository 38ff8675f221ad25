"""Whole texts as numpy arrays inside Arrow tasks.

A record batch is cut into slices of bounded text size, each slice becomes one array of
code points, and words are ranges of that array. Nothing is truncated: a text longer
than the bound forms a slice of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``limit`` bytes of ``column``, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.cast(pc.binary_length(batch.column(column)), pa.int64()), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Words:
    """Runs of letters in a slice of texts, in text order.

    ``codes`` holds the code points of all texts with a line break after each;
    ``text_start`` is where each text begins in it; ``start`` and ``end`` delimit the
    words and ``text_of`` names the text (row of the slice) each word is in.
    """

    codes: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_of: np.ndarray


def code_points(texts: list[str | None], after: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by ``after``, and where each text starts."""
    texts = ["" if t is None else t for t in texts]
    joined = after.join([*texts, ""])
    starts = np.zeros(len(texts), np.int64)
    np.cumsum([len(t) + len(after) for t in texts[:-1]], out=starts[1:])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def words(texts: list[str | None]) -> Words:
    """Lower-cased words (runs of letters) of the texts; a null text has none."""
    codes, text_start = code_points([t and t.lower() for t in texts])
    inside = letters()[codes]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    return Words(codes, text_start, start, end, np.searchsorted(text_start, start, side="right") - 1)


def word_hashes(w: Words, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, or of the first ``stem`` letters of words that have as many, and which words."""
    length = w.end - w.start
    which = np.arange(len(length)) if stem is None else np.flatnonzero(length >= stem)
    if not len(which):
        return np.zeros(0, np.uint64), which
    powers = np.cumprod(np.full(stem or int(length.max()), 0x9E3779B97F4A7C15, np.uint64))
    if stem is None:
        first = np.cumsum(length) - length
        within = np.arange(length.sum()) - np.repeat(first, length)
        sums = np.add.reduceat(w.codes[np.repeat(w.start, length) + within] * powers[within], first)
    else:
        sums = sum(w.codes[w.start[which] + i] * powers[i] for i in range(stem)) ^ np.uint64(stem)
    mixed = sums * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32)), which


def fold(doc_id):
    """Column telling whether a document is held out from learning: crc32 of its id as text, modulo 5, is 0."""
    from pyspark.sql import functions as F

    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample(rows, key: str, size: int):
    """About ``size`` rows of a DataFrame, chosen by the hash of ``key`` alone; all rows if there are fewer."""
    from pyspark.sql import functions as F

    total = rows.count()
    return rows if total <= size else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(size / total * (1 << 30)))
