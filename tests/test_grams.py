from collections import Counter

import pyarrow as pa
import pytest

from sitescope.functions.grams import TermTree, WordBatch
from sitescope.operators import vocabulary as voc

# Made-up words for the tests; empty ones are words too.
TEXTS = [["a", "b", "a", "b"], [], ["", "", "b"], ["b"], ["a", "b"]]


def test_term_tree_finds_every_occurrence_within_a_text():
    terms = {"a": 0, "a b": 1, "b a b": 2, " ": 3, "b b": 4, "a c": 5}
    texts, found = TermTree(terms).found(WordBatch(pa.array(TEXTS, pa.list_(pa.string()))))
    assert Counter(zip(texts.tolist(), found.tolist())) == {(0, 0): 2, (0, 1): 2, (0, 2): 1, (2, 3): 1, (4, 0): 1, (4, 1): 1}
    assert [len(a) for a in TermTree({}).found(WordBatch(pa.array(TEXTS, pa.list_(pa.string()))))] == [0, 0]


def _words(spark):
    """Pairs of frequent words in many made-up texts, each beside words of its own."""
    rows = [(f"r{i}", 1, [f"x{i % 5}", f"y{i % 5}", *[f"only{i}n{k}" for k in range(20)]]) for i in range(500)]
    return spark.createDataFrame(rows, "review_id string, n int, grams array<string>")


def test_vocabulary_does_not_count_rare_ngrams_one_by_one(spark, monkeypatch):
    counted = []
    cut = voc.cut_lineage
    monkeypatch.setattr(voc, "cut_lineage", lambda df: counted.append(cut(df)) or counted[-1])
    top = voc.vocabulary(_words(spark), size=5, orders=(1, 2)).where("n = 2").collect()
    assert [(r.term, r.occurrences) for r in top] == [(f"x{i} y{i}", 100) for i in range(5)]
    assert sum(df.count() for df in counted) < 500  # of 20,000 distinct n-grams


@pytest.mark.parametrize("buckets", [1, 7, 40])
def test_vocabulary_is_exact_when_terms_share_buckets(spark, monkeypatch, buckets):
    monkeypatch.setattr(voc, "BUCKETS", buckets)
    expected = Counter(" ".join(r.grams[i : i + 2]) for r in _words(spark).collect() for i in range(len(r.grams) - 1))
    top = voc.vocabulary(_words(spark), size=30, orders=(2,)).orderBy("term_index").collect()
    assert [(r.term, r.occurrences) for r in top] == sorted(expected.items(), key=lambda e: (-e[1], e[0]))[:30]


def test_approximate_vocabulary_needs_only_the_words(spark):
    top = voc.approx_vocabulary(_words(spark), size=5, error=0.001, orders=(2,)).collect()
    assert {(r.term, r.estimated_count) for r in top} == {(f"x{i} y{i}", 100) for i in range(5)}
