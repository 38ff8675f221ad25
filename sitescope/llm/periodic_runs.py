"""Periodic runs: stretches of a text that repeat one phrase at least four times in a row.

Periods are searched by powers of two. At scale B, texts are cut into blocks of B words, and a convolution compares each block
with the words that follow it: the sum of squared differences at distance d is zero exactly where the block occurs again
d words on. The convolution is a number-theoretic transform, so sums are exact integers; as many primes are
used as the largest possible sum needs. A run of period p, with B <= p < 2 B, holds at least two successive blocks that occur again p
words on. Such pairs are the seeds, extended word by word to the whole run.

Blocks with a word that does not come again within 2 B words can't match and are left out before; in ordinary text that is
nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitescope.llm.text import slices

SPACES = r"[\x20\x09-\x0D]+"
LEAST_LENGTH = 6
LEAST_EXPONENT = 4
#: Primes below 2**32 with roots of unity of order 2**27 or more.
PRIMES = [3489660929, 3221225473, 2281701377]
#: Numbers in a transform at a time.
BLOCK = 1 << 18
FAR = np.iinfo(np.int64).max


@cache
def _twiddles(size: int, prime: int, inverse: bool) -> list[np.ndarray]:
    """For each level of a transform, from ``size`` down to 2, the powers of that root of unity."""
    base = next(g for g in range(2, prime) if pow(g, (prime - 1) // 2, prime) == prime - 1)
    levels = []
    while size > 1:
        root = pow(base, (prime - 1) // size, prime)
        root = pow(root, -1, prime) if inverse else root
        powers = np.ones(1, np.uint64)
        while len(powers) < size // 2:
            powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % np.uint64(prime)])
        levels.append(powers)
        size //= 2
    return levels


def _transform(rows: np.ndarray, prime: int) -> np.ndarray:
    """Number-theoretic transform of each row, its entries in bit-reversed order."""
    p, shape = np.uint64(prime), rows.shape
    for powers in _twiddles(shape[1], prime, False):
        pairs = rows.reshape(shape[0], -1, 2, len(powers))
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % p, (low + p - high) % p * powers % p], axis=2)
    return rows.reshape(shape)


def _restore(rows: np.ndarray, prime: int) -> np.ndarray:
    """Inverse of ``_transform``."""
    p, shape = np.uint64(prime), rows.shape
    for powers in reversed(_twiddles(shape[1], prime, True)):
        pairs = rows.reshape(shape[0], -1, 2, len(powers))
        low, high = pairs[:, :, 0], pairs[:, :, 1] * powers % p
        rows = np.stack([(low + high) % p, (low + p - high) % p], axis=2)
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, prime)) % p


def _differences(block: np.ndarray, following: np.ndarray, prime: int) -> np.ndarray:
    """For each row and distance, the sum of squared differences between a block and the words there, modulo ``prime``."""
    p, size = np.uint64(prime), block.shape[1]
    backwards = np.zeros_like(following)
    backwards[:, 0], backwards[:, size + 1 :] = block[:, 0], block[:, :0:-1]
    products = _restore(_transform(following, prime) * _transform(backwards, prime) % p, prime)[:, :size]
    sums = np.cumsum(following * following % p, axis=1)
    within = sums[:, size - 1 : 2 * size - 1].copy()
    within[:, 1:] -= sums[:, : size - 1]
    return (within + (block * block % p).sum(axis=1, keepdims=True) + 2 * (p - products)) % p


def _matches(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block's first word and a distance from ``size`` to ``2 * size - 1`` at which the block occurs again."""
    label = np.zeros(int(words.max()) + 1, np.uint64)
    known = np.unique(words[at[:, None] + np.arange(size)]) if len(at) * size < BLOCK else np.arange(len(label))
    label[known] = np.arange(1, len(known) + 1)
    bound, primes = size * (len(known) + 1) ** 2, 1
    while np.prod([*map(float, PRIMES[:primes])]) <= bound:
        primes += 1
    padded = np.concatenate([label[words], np.zeros(3 * size, np.uint64)])
    found, step = [], max(1, BLOCK // (2 * size))
    for i in range(0, len(at), step):
        rows = at[i : i + step, None]
        block, following = padded[rows + np.arange(size)], padded[rows + size + np.arange(2 * size)]
        equal = np.ones(block.shape, bool)
        for prime in PRIMES[:primes]:
            equal &= _differences(block, following, prime) == 0
        row, distance = np.nonzero(equal)
        found.append((at[i + row], distance + size))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, room: np.ndarray) -> np.ndarray:
    """How many words on from ``at``, at most ``room``, equal those ``period`` words later."""
    reached, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 32
    while len(active):
        offset = reached[active, None] + np.arange(width)
        inside = offset < room[active, None]
        here = np.where(inside, at[active, None] + step * offset, 0)
        equal = inside & (words[here] == words[np.where(inside, here + period[active, None], 0)])
        count = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
        reached[active] += count
        active = active[count == width]
    return reached


def _extended(words: np.ndarray, first: np.ndarray, period: np.ndarray, size: int, start_of: np.ndarray, end_of: np.ndarray) -> np.ndarray:
    """Start, end and period of the stretches around two or more successive blocks that match at one distance."""
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    joined = (np.diff(first) == size) & (np.diff(period) == 0)
    new, last = np.flatnonzero(np.append(True, ~joined)[: len(first)]), np.flatnonzero(np.append(~joined, True)[: len(first)])
    new, last = new[last > new], last[last > new]
    period, start, end = period[new], first[new], first[last] + size
    left = _reach(words, start - 1, period, -1, start - start_of[start])
    right = _reach(words, end, period, 1, end_of[start] - end - period)
    return np.column_stack([start - left, end + right + period, period])


def periodic_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest period of every run, in order.

    ``words`` numbers the words of all texts in a row, ``lengths`` says how many each text has; positions count from the first text's first word.
    """
    n, ends = len(words), np.cumsum(lengths)
    end_of, start_of = np.repeat(ends, lengths), np.repeat(ends - lengths, lengths)
    order = np.argsort(words, kind="stable")
    again = np.full(n, FAR)
    again[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], order[1:] - order[:-1], FAR)
    again[np.where(again < FAR, np.arange(n) + again, 0) >= end_of] = FAR
    found, size = [np.zeros((0, 3), np.int64)], 1
    while LEAST_EXPONENT * size <= max(lengths, default=0):
        alive = again < 2 * size
        beside = np.concatenate([[False], alive, [False]])
        at = np.flatnonzero(alive & (beside[:-2] | beside[2:])) * size
        if len(at):
            first, period = _matches(words, at, size)
            inside = first + period + size <= end_of[first]
            found.append(_extended(words, first[inside], period[inside], size, start_of, end_of))
        if len(again) % 2:
            again = np.append(again, FAR)
        again, size = np.maximum(again[::2], again[1::2]), 2 * size
    start, end, period = np.concatenate(found).T
    long = end - start >= np.maximum(LEAST_LENGTH, LEAST_EXPONENT * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # Multiples of a run's period are periods of the same stretch: the smallest comes first.
    new = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)]) if len(start) else np.zeros(0, bool)
    order = np.lexsort((period[new], start[new]))
    return start[new][order], end[new][order], period[new][order]


def _list(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length, period; in words, numbered from 0) and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of six words or more that repeats its smallest period four times or more, and that no neighbouring word extends. Runs
    can overlap; they come by start, then period. ``collapsed`` joins the words that stay by single spaces. Words are what lies between
    ASCII white space. One row comes out for each row in, repeated ids included; a null or empty text has no runs and an empty ``collapsed``.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = pc.split_pattern_regex(pc.fill_null(part.column("text"), ""), SPACES)
            values = split.flatten()
            real = pc.not_equal(values, "").to_numpy(zero_copy_only=False)
            lengths = np.diff(np.append(0, np.cumsum(real))[split.offsets.to_numpy() - split.offsets[0].as_py()])
            values = values.filter(pa.array(real))
            start, end, period = periodic_runs(values.dictionary_encode().indices.to_numpy().astype(np.int64), lengths)
            ends = np.cumsum(lengths)
            text = np.searchsorted(ends, start, side="right")
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start - (ends - lengths)[text], end - start, period)], ["start", "length", "period"])
            change = np.bincount(start + period, minlength=len(values) + 1) - np.bincount(end, minlength=len(values) + 1)
            stays = np.cumsum(change)[:-1] == 0
            kept = np.diff(np.append(0, np.cumsum(stays))[np.append(0, ends)])
            collapsed = pc.binary_join(_list(kept, values.filter(pa.array(stays))), " ")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _list(np.bincount(text, minlength=len(lengths)), runs), collapsed], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
