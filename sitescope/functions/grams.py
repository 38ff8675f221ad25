"""N-grams of whole batches of word lists, as arrays of numbers: no n-gram is built as text unless it is asked for."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: An odd number whose multiples spread over all 64 bits, so that the order of words counts.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """The words of a batch of texts in one row, each distinct word with a number.

    ``names`` has the distinct words, ``codes`` the number of each word and ``texts`` the text that it stands in.
    """

    def __init__(self, lists: pa.ListArray):
        words = lists.flatten().dictionary_encode()
        self.size = len(lists)
        self.names = words.dictionary
        self.codes = words.indices.to_numpy().astype("int64")
        self.texts = np.repeat(np.arange(self.size), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())

    def starts(self, n: int) -> np.ndarray:
        """Places where ``n`` words of one text begin."""
        return np.flatnonzero(self.texts[: max(len(self.texts) - n + 1, 0)] == self.texts[n - 1 :])

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word, the same one in every batch."""
        return hash_array(self.names.to_numpy(zero_copy_only=False), categorize=False)[self.codes]

    def buckets(self, n: int, starts: np.ndarray, number: int) -> np.ndarray:
        """One of ``number`` buckets for each n-gram at ``starts``, the same one in every batch."""
        hashes = self.hashes
        mixed = hashes[starts]
        for k in range(1, n):
            mixed = mixed * SPREAD + hashes[starts + k]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
        return ((mixed >> np.uint64(32)) % np.uint64(number)).astype("int64")

    def distinct(self, n: int, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The distinct n-grams at ``starts``, words joined by one space, and how often each occurs there."""
        numbers = self.codes[starts]
        for k in range(1, n):
            # Numbered anew at each word, so that they stay below the number of places.
            numbers = np.unique(numbers, return_inverse=True)[1] * len(self.names) + self.codes[starts + k]
        _, first, counts = np.unique(numbers, return_index=True, return_counts=True)
        words = [self.names.take(pa.array(self.codes[starts[first] + k])) for k in range(n)]
        return (pc.binary_join_element_wise(*words, " ") if n > 1 else words[0]), counts


class TermTree:
    """Terms by their words, to find all their occurrences in a batch of texts at once.

    ``terms`` maps each term, words joined by one space, to its number.
    """

    def __init__(self, terms: dict[str, int]):
        words, steps, self.numbers = {}, {}, [-1]
        for term, number in terms.items():
            node = 0
            for word in term.split(" "):
                step = (node, words.setdefault(word, len(words)))
                if step not in steps:
                    steps[step] = len(self.numbers)
                    self.numbers.append(-1)
                node = steps[step]
            self.numbers[node] = number
        self.words = pa.array(list(words), pa.string())
        keys = np.array([node * len(words) + word for node, word in steps], "int64")
        order = np.argsort(keys)
        self.keys, self.nodes, self.numbers = keys[order], np.array(list(steps.values()), "int64")[order], np.array(self.numbers)

    def found(self, batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Text and term number of every occurrence."""
        known = pc.fill_null(pc.index_in(batch.names, value_set=self.words), -1).to_numpy().astype("int64")[batch.codes]
        starts, nodes, n = np.arange(len(known) if len(self.keys) else 0), 0, 0
        texts, numbers = [np.empty(0, "int64")], [np.empty(0, "int64")]
        while len(starts):
            ends = starts + n
            fits = ends < len(known)
            fits[fits] = (batch.texts[ends[fits]] == batch.texts[starts[fits]]) & (known[ends[fits]] >= 0)
            starts, keys = starts[fits], (nodes if n == 0 else nodes[fits]) * len(self.words) + known[ends[fits]]
            places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[places] == keys
            starts, nodes, n = starts[hit], self.nodes[places[hit]], n + 1
            terms = self.numbers[nodes]
            texts.append(batch.texts[starts[terms >= 0]])
            numbers.append(terms[terms >= 0])
        return np.concatenate(texts), np.concatenate(numbers)
