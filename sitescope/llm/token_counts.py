"""Token counts without tokens: the best segmentation's number of pieces.

An Aho-Corasick automaton of the vocabulary lists every piece that ends at each position,
the longest first; dynamic programming carries the best score and its number of pieces. Ties
fall as in ``pieces``: the first of equal candidates stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitescope.llm.pieces import MARK, NORMAL, USER_DEFINED, Vocabulary, chunks
from sitescope.llm.text import code_points, slices


def automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """All usable pieces as (length, score, pieces); letters that are in pieces only count as unknown ones."""
    whole = (vocabulary.bytes >= 0).all()
    found = ahocorasick.Automaton()
    usable = [i for i, kind in enumerate(vocabulary.kinds) if kind in (NORMAL, USER_DEFINED)]
    for letter in {c for i in usable for c in vocabulary.pieces[i]}:
        found.add_word(letter, (1, vocabulary.unknown_score, len(letter.encode()) if whole else 1))
    for i in usable:
        found.add_word(vocabulary.pieces[i], (len(vocabulary.pieces[i]), int(vocabulary.scores[i]), 1))
    found.make_automaton()
    return found


def count_pieces(distinct: list[str], vocabulary: Vocabulary, pieces: ahocorasick.Automaton) -> np.ndarray:
    """Number of pieces of each chunk. Two letters that are in no piece stand between chunks, so no match reaches across."""
    marked = [c.replace(" ", MARK) for c in distinct]
    between = 2 * next(letter for letter in map(chr, range(1, 0xD800)) if letter not in pieces)
    points, start = code_points(marked, after=between)
    joined = between.join([*marked, ""])
    best, count, last = [0] * (len(joined) + 1), [0] * (len(joined) + 1), -1
    for end, (length, score, number) in pieces.iter(joined):
        begin = end + 1 - length
        total = best[begin] + score
        if end != last or total > best[end + 1]:
            best[end + 1], count[end + 1], last = total, count[begin] + number, end
    # A letter outside the vocabulary ends a run of known ones and stands for itself.
    known = vocabulary.trie.alphabet[points] > 0
    whole = (vocabulary.bytes >= 0).all()
    alone = 1 + (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF) if whole else np.ones(len(points), int)
    run_end = known & ~np.append(known[1:], False)
    value = np.where(known, np.where(run_end, np.array(count[1:]), 0), alone)
    value[np.append(start[1:], len(points)) - 1] = 0
    value[np.append(start[1:], len(points)) - 2] = 0
    return np.add.reduceat(value, start) if len(start) else value


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``tokens``, the number of pieces of every whole text; 0 if it is null or empty.

    One row comes out for each row in, repeated ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = automaton(shared.value)
        for part in slices(batches, limit=16_000_000):
            distinct, order, text_start = chunks(part.column("text"))
            blocks = (distinct.slice(i, 5000).to_pylist() for i in range(0, len(distinct), 5000))
            counts = np.concatenate([np.zeros(0, int), *(count_pieces(block, shared.value, pieces) for block in blocks)])
            sums = np.append(0, np.cumsum(counts[order]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(sums[text_start]), pa.int64())], ["doc_id", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, tokens long")
