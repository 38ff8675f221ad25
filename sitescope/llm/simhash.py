"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is compared only with those that share an anchor. The anchors are words of the
binary Golay code: 23 bits, covering radius 3, so every block of 21 or 22 bits lies within
3 bits of exactly one code word. A fingerprint has three such blocks, and two
fingerprints within 4 bits of each other differ by at most 2 bits in some two of them. Halfway
between the two there is a point one bit from either, and this point's anchors
are in reach of both: each fingerprint goes to every anchor pair within the covering radius
plus its share of the threshold, one bit more in one of the two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.components import connected
from sitescope.llm.tables import sent, stored
from sitescope.llm.text import slices

MOST_BITS = 4
GOLAY = 0b101011100011
BLOCKS = ((0, 22), (22, 21), (43, 21))


def _shingle_hashes(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle of the texts, and the number of shingles of each text."""
    octets = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *octets, b""]).lower(), np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    text_end = np.cumsum([len(x) + 1 for x in octets])
    kept = np.append(True, ~(space[1:] & space[:-1]))
    place = np.cumsum(kept) - 1
    text_end = place[text_end]
    data, space = np.where(space, np.uint8(32), data)[kept], space[kept]
    edge = np.flatnonzero(np.diff(~space, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    upto = np.searchsorted(start, text_end)
    count = np.diff(upto, prepend=0)
    shingles = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    first = np.repeat(upto - count - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    last = np.minimum(first + words, np.repeat(upto, shingles)) - 1
    buffer, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(buffer[a:b], 42) for a, b in zip(start[first].tolist(), end[last].tolist())]
    return np.array(hashes, np.uint64), shingles


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every whole text.

    A-Z count as a-z, and words are split at ASCII white space. A bit is 1 if it is set in more than half of the hashes of
    the text's shingles; fewer words form one shingle, and a text without any (or null) has fingerprint 0.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, count = _shingle_hashes(part.column("text").to_pylist(), words)
            some = np.flatnonzero(count)
            begin = (np.cumsum(count) - count)[some]
            result = np.zeros(part.num_rows, np.uint64)
            for bit in range(64 if len(some) else 0):
                ones = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1), begin)
                result[some] |= (2 * ones > count[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(result.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, fingerprint long")


@cache
def _anchor_table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words; per syndrome the errors of up to 3 and of 4 bits (-1: none)."""
    syndrome = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        syndrome ^= np.where(syndrome >> bit & 1, GOLAY << bit - 11, 0).astype(np.int32)
    near, far = np.full(1 << 11, -1), [[] for _ in range(1 << 11)]
    for size in range(5):
        for bits in combinations(range(23), size):
            error = sum(1 << b for b in bits)
            if size < 4:
                near[syndrome[error]] = error
            else:
                far[syndrome[error]].append(error)
    table = np.full((1 << 11, max(map(len, far))), -1)
    for row, errors in zip(table, far):
        row[: len(errors)] = errors
    return syndrome.astype(np.int16), near, table


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchor pairs in reach of each fingerprint: the anchors, and the place of the fingerprint."""
    syndrome, near, far = _anchor_table()
    blocks = [(prints.view(np.uint64) >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64) for shift, width in BLOCKS]
    reach = []
    for block in blocks:
        s = syndrome[block]
        reach.append((block ^ near[s], np.where(far[s] >= 0, block[:, None] ^ far[s], -1)))
    found, whose = [], []
    for number, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2)):
        (home_i, far_i), (home_j, far_j) = reach[i], reach[j]
        pairs = np.column_stack([home_i << 23 | home_j, np.where(far_i >= 0, far_i << 23 | home_j[:, None], -1), np.where(far_j >= 0, home_i[:, None] << 23 | far_j, -1)])
        row, column = np.nonzero(pairs >= 0)
        found.append(pairs[row, column] | number << 46)
        whose.append(row)
    return np.concatenate(found), np.concatenate(whose)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``keys``, and where the groups begin in each."""
    rest: list[pa.RecordBatch] = []

    def cuts(table: pa.Table) -> np.ndarray:
        columns = [table.column(k).to_numpy() for k in keys]
        return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and all(rest[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            rest.append(batch)  # one group goes on through the whole batch, or nearly
            continue
        table = pa.Table.from_batches([*rest, batch])
        begins = cuts(table)
        if begins[-1]:
            yield table.slice(0, begins[-1]), begins[:-1]
        rest = table.slice(begins[-1]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, cuts(table)


def _chained(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Place of a representative for each fingerprint of a group; linked ones share it."""
    root, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left):
        seed, left = left[0], left[1:]
        frontier = np.array([seed])
        while len(frontier) and len(left):
            some, frontier = frontier[:256], frontier[256:]
            near = (np.bitwise_count(prints[some][:, None] ^ prints[left]) <= most_bits).any(0)
            root[left[near]] = seed
            frontier, left = np.append(frontier, left[near]), left[~near]
    return root


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, group_size: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most_bits`` (at most 4) of each other.

    In a large group of an anchor only a spanning set of the links comes out, so a dense group gives as many links as it has
    members. An anchor with more than ``group_size`` fingerprints is split into parts, and every
    two parts are compared in a task of their own.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the anchors cover differences of up to {MOST_BITS} bits")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            found, whose = anchors(values)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(values[whose])], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["anchor", "low", "high"]):
            values = table.column("fingerprint").to_numpy()
            bits = values.view(np.uint64)
            sizes = np.diff(np.append(begins, len(values)))
            ends = np.repeat(begins + sizes, sizes)
            small = np.flatnonzero(np.repeat(sizes <= 64, sizes))
            a, b = [values[:0]], [values[:0]]
            for step in range(1, 64):
                small = small[small + step < ends[small]]
                near = small[np.bitwise_count(bits[small] ^ bits[small + step]) <= most_bits]
                a.append(values[near])
                b.append(values[near + step])
            for begin, size in zip(begins[sizes > 64], sizes[sizes > 64]):
                group = values[begin : begin + size]
                root = _chained(group.view(np.uint64), most_bits)
                a.append(group[root != np.arange(size)])
                b.append(group[root[root != np.arange(size)]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, prints.count() // 200_000)  # each row becomes 29
    placed = prints.select("fingerprint").distinct().repartition(tasks).mapInArrow(place, "anchor long, fingerprint long")
    hot = sent(stored(placed.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > group_size), "anchors"))
    parts = F.coalesce(F.ceil(F.col("n") / group_size), F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    grouped = (
        placed.join(hot, "anchor", "left").select("anchor", "fingerprint", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("anchor", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
        .repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high")
    )
    return grouped.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest doc_id reachable over links.

    Texts without words share fingerprint 0 and are linked like any others. One row comes out for each row in;
    rows that repeat an id count as documents of their own, null ids are never a component's id
    unless it has no other. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    stars = connected(near_links(prints, most_bits))
    rooted = first.join(stars, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
