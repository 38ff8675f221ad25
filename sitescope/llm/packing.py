"""Packing of tokenized documents into training sequences, by patterns.

How documents share sequences depends on their lengths alone, so the plan is made from the histogram of lengths, which has no
more entries than a sequence has tokens, whatever the size of the corpus. Patterns are sets of up to three lengths that fill a
sequence exactly. Non-negative least squares finds how often to use each so that together they come close to the
histogram; the counts are rounded down. What is left is packed by size: the longest length first, then the longest that
still fits, and the set found that way is a pattern too, used as often as its lengths allow.

Every piece then finds its place by its length and its number among the pieces of that length. Pieces are numbered where they
are made, and so are never sorted or gathered.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.tables import sent, stored
from sitescope.llm.text import slices

SIZE = 1024
END = 2
#: How byte-level vocabularies split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The most steps of the fit, and patterns looked at in each.
STEPS, CANDIDATES = 20, 20_000


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of one to three of ``lengths`` that sum to ``size``: rows in descending order, filled up with zeros."""
    there = np.zeros(size + 1, bool)
    there[lengths] = True
    there[0] = True
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    fits = (first >= second) & (second >= third) & (third >= 0) & there[first] & there[second] & there[np.maximum(third, 0)]
    return np.column_stack([first[fits], second[fits], third[fits]])


def _apart(patterns: np.ndarray, gain: np.ndarray) -> list[int]:
    """Patterns with the highest gain of which no two share a length."""
    used, chosen = np.zeros(patterns.max() + 1, bool), []
    order = np.argsort(-gain, kind="stable")[:CANDIDATES]
    for i, lengths in zip(order[gain[order] > 0].tolist(), patterns[order].tolist()):
        lengths = [length for length in lengths if length]
        if not used[lengths].any():
            used[lengths] = True
            chosen.append(i)
    return chosen


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: a least squares fit to the histogram without negative counts.

    An active set method: in every step the patterns that reduce the error most join the set, no two of them with
    a length in common, and those whose count would turn negative leave it. The best fit of all steps counts.
    """
    active, matrix, values = np.zeros(0, int), np.zeros((len(histogram), 0)), np.zeros(0)
    best, least = np.zeros(len(patterns)), np.inf
    for _ in range(STEPS):
        error = histogram - matrix @ values
        error[0] = 0
        if error @ error < least:
            best, least = np.bincount(active, values, len(patterns)), error @ error
        gain = error[patterns].sum(axis=1)
        gain[active] = 0
        joining = _apart(patterns, np.where(gain > 0.5, gain, 0))
        if not joining:
            break
        made = np.zeros((len(histogram), len(joining)))
        np.add.at(made, (patterns[joining].T, np.arange(len(joining))), 1)
        made[0] = 0
        active, matrix = np.append(active, joining), np.hstack([matrix, made])
        while len(active):
            values = np.linalg.solve(matrix.T @ matrix + 1e-6 * np.eye(len(active)), matrix.T @ histogram)
            if (values > 0).all():
                break
            active, matrix, values = active[values > 0], matrix[:, values > 0], values[values > 0]
    return best


def plan(histogram: dict[int, int], size: int = SIZE) -> list[tuple[dict[int, int], int]]:
    """Patterns, each as {length: number of pieces}, and how often each is used; together they use up the histogram."""
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    patterns, planned = full_patterns(np.flatnonzero(left), size), []
    repeats = fit_repeats(patterns, left) if len(patterns) else np.zeros(0)

    def use(pattern: dict[int, int], times: int) -> None:
        if times > 0:
            planned.append((pattern, times))
            for length, number in pattern.items():
                left[length] -= number * times

    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        pattern = dict(Counter(int(length) for length in patterns[i] if length))
        use(pattern, min(int(repeats[i] + 1e-6), *(int(left[length]) // number for length, number in pattern.items())))
    while left.any():
        room, longest, pattern = size, size, {}
        while len(fitting := np.flatnonzero(left[: min(room, longest) + 1])):
            length = int(fitting[-1])
            pattern[length] = min(int(left[length]), room // length)
            room, longest = room - length * pattern[length], length - 1
        use(pattern, min(int(left[length]) // number for length, number in pattern.items()))
    return planned


def load_ranks(path: str) -> dict[bytes, int]:
    """The byte-level vocabulary of a file with a line for each token: its bytes in base 64, and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _places(length: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number of each piece among those of its length, counting on from ``seen``, which is updated."""
    order = np.argsort(length, kind="stable")
    counts = np.bincount(length, minlength=len(seen))
    place = np.empty(len(length), np.int64)
    place[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
    seen += counts
    return place


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], size: int = SIZE, end: int = END) -> DataFrame:
    """The tokens of every text and ``end``, cut into pieces of at most ``size``; the first piece is the shorter one.

    ``start`` counts the document's tokens before a piece. ``part`` and ``place`` name the task that made a piece and the piece's
    number among those of its length there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, part = encoder(shared.value), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for rows in slices(batches):
            ids = []
            for text in rows.column("text").to_pylist():
                ids += [encoding.encode_to_numpy(text, disallowed_special=()) if text else np.zeros(0, np.uint32), np.array([end], np.uint32)]
            total = np.array([len(tokens) + 1 for tokens in ids[::2]])
            pieces = -(-total // size)
            document = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            shorter = (total - size * (pieces - 1))[document]
            length, start = np.where(piece == 0, shorter, size), np.where(piece == 0, 0, shorter + (piece - 1) * size)
            bounds = np.append(0, np.cumsum(length)) * 4
            tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids).astype("<u4"))])
            columns = [rows.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), tokens.cast(pa.binary()), pa.array(np.full(len(length), part)), pa.array(_places(length, seen))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part long, place long")


def pack(docs: DataFrame, ranks: dict[bytes, int], size: int = SIZE, end: int = END) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of at most ``size`` tokens as the plan finds.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in the document's tokens, ``ids`` (little-endian 32-bit numbers),
    ``sequence_id`` (from 0, without gaps) and ``offset`` in the sequence. A document of up to ``size`` tokens is one piece. A null or empty text
    has the token ``end`` alone; rows that repeat an id are documents of their own.
    """
    pieces = stored(cut_documents(docs, ranks, size, end), "pieces")
    counts = stored(pieces.groupBy("part", "length").count(), "lengths")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "lengths")
    histogram = {row["length"]: row["count"] for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    slots, first, sequence = [], Counter(), 0
    for pattern, times in plan(histogram, size):
        offset = 0
        for length, number in pattern.items():
            slots.append((length, first[length], first[length] + number * times, number, sequence, offset))
            first[length] += number * times
            offset += number * length
        sequence += times
    plans = docs.sparkSession.createDataFrame(slots, "length long, first long, after long, number long, sequence long, at long")
    numbered = pieces.join(sent(counts.drop("count")), ["part", "length"]).withColumn("place", F.col("place") + F.col("earlier"))
    placed = numbered.join(F.broadcast(plans), "length").where("place >= first and place < after").withColumn("place", F.col("place") - F.col("first"))
    return placed.select("doc_id", "piece", "start", "length", "ids", (F.col("sequence") + F.expr("place div number")).alias("sequence_id"), (F.col("at") + F.col("place") % F.col("number") * F.col("length")).alias("offset"))
