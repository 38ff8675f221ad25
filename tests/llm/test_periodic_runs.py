"""Periodic runs against a brute-force search, over texts made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescope.llm.periodic_runs import find_runs, periodic_runs


def brute_runs(words):
    """(start, length, period) of every run, by start, then period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def brute_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(seed):
    r = random.Random(seed)
    words = []
    while len(words) < r.choice([3, 40, 300]):
        phrase = [r.choice("abc") for _ in range(r.choice([1, 2, 3, 5, 8, 17, 33]))]
        words += (phrase * r.randint(1, 7))[: r.randint(1, 150)]
    return words


def test_runs_match_brute_force():
    texts = [made_up(seed) for seed in range(250)] + [["a"] * 70, ["a"] * 5, ["a"] * 6, [], list("ab" * 4), list("ab" * 3 + "a")]
    numbers, lengths = np.array([ord(w) for t in texts for w in t]) - 97, np.array([len(t) for t in texts])
    first = np.cumsum(lengths) - lengths
    want = [(int(s + begin), int(s + begin + length), p) for begin, t in zip(first, texts) for s, length, p in brute_runs(t)]
    assert [tuple(map(int, run)) for run in zip(*periodic_runs(numbers, lengths))] == want


@pytest.mark.parametrize("distinct", [3, 3_000_000])
def test_runs_with_large_word_numbers_and_long_periods(distinct):
    r = np.random.default_rng(4)
    phrase = r.integers(0, distinct, 1_500)
    words = np.concatenate([r.integers(0, distinct, 77), np.tile(phrase, 5)[:6_200], r.integers(0, distinct, 50)])
    runs = [tuple(map(int, run)) for run in zip(*periodic_runs(words, np.array([len(words)]))) if run[2] > 100]
    assert [(s <= 77 <= s + 9, 6277 <= e <= 6286, p) for s, e, p in runs] == [(True, True, 1_500)]


def test_whole_texts(spark):
    texts = [" ".join(made_up(seed)) for seed in range(40)] + [None, "", " \n\t", "\x0bü\fü ü\rü\n\nü  ü ", "a a a a a a", "spam and " * 20_000, "one two three"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "x " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("runs", "start", "collapsed")})
    got = find_runs(docs).collect()
    assert sorted((r.doc_id or -1 for r in got)) == sorted(i or -1 for i, _ in rows)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", dict(rows)[row.doc_id] or "")
        runs = [(0, 40_000, 2)] if len(words) == 40_000 else brute_runs(words)
        assert [tuple(run) for run in row.runs] == runs and row.collapsed == brute_collapsed(words, runs)
    assert find_runs(docs.limit(0)).count() == 0
