"""Packing: every token has one place, sequences have no gaps and are few. Texts are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitescope.llm import packing
from sitescope.llm.queries import packed_documents

TEXTS = [None, "", " ", "a", "It's  10 o'clock,\n\n\tisn't it?  ", "é  x　 　y\x85 z <|endoftext|> \x1f!", "日本語 🙂🙂 text", "x" * 3_000, "word and " * 1_500]


@pytest.fixture(scope="module")
def ranks():
    return packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made.encode_special_tokens = True
    return made


def check_sequences(rows, size):
    """No gaps and no overlaps in any sequence; gives their number."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= size
    return len(sequences)


@pytest.mark.parametrize("size", [1024, 10])
def test_every_token_has_one_place(spark, ranks, tokenizer, size):
    r = random.Random(size)
    texts = TEXTS + ["".join(r.choices("ab \n.é1", k=r.randint(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (3, "again")], "doc_id long, text string").withColumns({c: F.lit("x") for c in ("length", "part", "place", "first")})
    rows = packing.pack(docs.repartition(5), ranks, size).collect()
    check_sequences(rows, size)
    pieces = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    for doc_id, text in enumerate(texts):
        if doc_id == 3:
            continue
        found = sorted(pieces[doc_id], key=lambda row: row.piece)
        assert [row.start for row in found] == [0, *np.cumsum([row.length for row in found])[:-1]] and all(row.length == size for row in found[1:])
        assert np.frombuffer(b"".join(row.ids for row in found), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert len(pieces[3]) == 2 * len(pieces[1])
    assert packing.pack(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("case", ["even", "halves", "short", "one length", "long"])
def test_plan_uses_up_the_histogram_with_few_sequences(case):
    r = np.random.default_rng(2)
    lengths = {"even": r.integers(1, 1025, 50_000), "halves": r.normal(500, 30, 50_000), "short": r.geometric(1 / 20, 50_000), "one length": [400] * 999, "long": r.integers(700, 1025, 999)}[case]
    histogram = {int(n): int(c) for n, c in zip(*np.unique(np.clip(lengths, 1, 1024).astype(int), return_counts=True))}
    planned, used = packing.plan(histogram), {}
    for pattern, times in planned:
        assert sum(n * count for n, count in pattern.items()) <= 1024
        for n, count in pattern.items():
            used[n] = used.get(n, 0) + count * times
    assert used == histogram
    pieces, tokens = sum(histogram.values()), sum(n * c for n, c in histogram.items())
    needed = max(tokens / 1024, sum(c for n, c in histogram.items() if n > 512), pieces / (1024 // min(histogram)))
    assert sum(times for _, times in planned) <= needed * 1.01 + 1


def test_documents_of_the_tables(spark, sf0001, tokenizer):
    rows = packed_documents(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert {r.doc_id for r in rows} == set(texts)
    assert check_sequences(rows, 1024) <= sum(r.length for r in rows) / 1024 * 1.05 + 1
