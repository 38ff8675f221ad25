"""N-gram vocabulary, term counts, inverse document frequency and TF-IDF features.

The vocabulary is ranked by total occurrences with a full tie-break (term ascending),
so it does not depend on partitioning. Term counting explodes grams and meets the
vocabulary in a broadcast join whose size is bounded by the vocabulary size parameter
(at most orders x size rows), then aggregates per (review, order, term) with map-side
combining.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.grams import WordBatch
from sitescope.operators.reviews import NGRAM_ORDERS
from sitescope.session import cut_lineage

VOCABULARY_SIZE = 5460
MIN_DOC_FREQ = 5


def gram_occurrences(stacked: DataFrame) -> DataFrame:
    """Total occurrences of each (order, term) over all reviews."""
    return stacked.select("n", F.explode("grams").alias("term")).groupBy("n", "term").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def top_terms(occurrences: DataFrame, size: int = VOCABULARY_SIZE, orders=NGRAM_ORDERS) -> DataFrame:
    """The ``size`` most frequent terms of each order, ties by term, with term_index from 0.

    Each order is a bounded ordered limit (per-partition top-k, then a merge of at most
    partitions x size rows); the final numbering sees at most orders x size rows.
    """
    ordered = [F.col("occurrences").desc(), F.col("term").asc()]
    by_rank = Window.orderBy(*ordered)
    top = None
    for n in orders:
        part = (
            occurrences.where(F.col("n") == n)
            .orderBy(*ordered)
            .limit(size)
            .select(
                F.lit(n).cast("int").alias("n"),
                (F.row_number().over(by_rank) - 1).cast("int").alias("term_index"),
                "term",
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
        top = part if top is None else top.unionByName(part)
    return top


#: Buckets whose numbers are moved and added up together.
BUCKETS_PER_ROW = 1 << 13


def _bucket_totals(stacked: DataFrame, orders, buckets: int) -> dict[int, np.ndarray]:
    """Occurrences of the n-grams of each order in each of ``buckets`` buckets.

    The table has at most orders x buckets numbers, in every task and on the driver, however many reviews there are. Tasks pass it
    on in rows of many numbers, each of as few bytes as the largest one needs.
    """
    schema = "n int, start int, width int, totals binary"

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int32(), pa.int32(), pa.int32(), pa.binary()))], ["n", "start", "width", "totals"])

    def count(batches):
        totals = {n: np.zeros(buckets, "int64") for n in orders}
        for batch in batches:
            words = WordBatch(batch.column(0))
            for n in orders:
                totals[n] += np.bincount(words.buckets(n, words.starts(n), buckets), minlength=buckets)
        for n in orders:
            for start in range(0, buckets, BUCKETS_PER_ROW):
                part = totals[n][start : start + BUCKETS_PER_ROW]
                if part.any():
                    part = part.astype(np.min_scalar_type(part.max()))
                    yield rows([(n, start, part.itemsize, part.tobytes())])

    def add(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        total = sum(np.frombuffer(r["totals"], f"u{r['width']}").astype("int64") for r in parts)
        return pa.Table.from_batches([rows([(parts[0]["n"], parts[0]["start"], 8, total.tobytes())])])

    counted = stacked.where("n = 1").select("grams").mapInArrow(count, schema)
    totals = {n: np.zeros(buckets, "int64") for n in orders}
    for r in counted.groupBy("n", "start").applyInArrow(add, schema).toArrow().to_pylist():
        part = np.frombuffer(r["totals"], "int64")
        totals[r["n"]][r["start"] : r["start"] + len(part)] = part
    return totals


def _occurrences_within(stacked: DataFrame, wanted: dict[int, np.ndarray]) -> DataFrame:
    """Total occurrences of each (order, term) whose bucket is ``wanted``."""

    def count(batches):
        for batch in batches:
            words = WordBatch(batch.column(0))
            for n, buckets in wanted.items():
                starts = words.starts(n)
                terms, counts = words.distinct(n, starts[buckets[words.buckets(n, starts, len(buckets))]])
                yield pa.RecordBatch.from_arrays([np.full(len(terms), n, "int32"), terms, counts.astype("int64")], ["n", "term", "occurrences"])

    counted = stacked.where("n = 1").select("grams").mapInArrow(count, "n int, term string, occurrences bigint")
    return cut_lineage(counted.groupBy("n", "term").agg(F.sum("occurrences").alias("occurrences")))


def _fullest(totals: np.ndarray, size: int) -> float:
    """Occurrences in the last of the ``size`` fullest buckets."""
    return float(np.partition(totals, -size)[-size]) if size <= len(totals) else 0.0


#: Buckets of each order for the exact vocabulary: several for each occurrence of a term that just belongs to it.
BUCKETS = 1 << 20


def vocabulary(stacked: DataFrame, size: int = VOCABULARY_SIZE, orders=NGRAM_ORDERS) -> DataFrame:
    """The vocabulary of ``stacked`` grams, of which only the words (n = 1) are read.

    Most n-grams occur once or twice, and counting each of them takes far more room than the reviews. So n-grams are first
    counted by hashed buckets. A term occurs at most as often as its bucket, so only terms of buckets with some least number of
    occurrences are then counted one by one. If the last term of the vocabulary reaches that number, no other term can
    belong to it; otherwise the terms are counted again from a lower number.
    """
    totals = _bucket_totals(stacked, orders, BUCKETS)
    # What the bucket of the last term holds beside that term is about the mean; a fifth is left for chance.
    least = {n: max(1, int(0.8 * (_fullest(totals[n], size) - totals[n].mean()))) for n in orders}
    while True:
        top = top_terms(_occurrences_within(stacked, {n: totals[n] >= least[n] for n in orders}), size, orders)
        last = {r["n"]: r["last"] for r in top.where(F.col("term_index") == size - 1).select("n", F.col("occurrences").alias("last")).collect()}
        missed = [n for n in orders if least[n] > max(1, last.get(n, 0))]
        if not missed:
            return top
        for n in missed:
            least[n] = last.get(n, least[n] // 2)


def term_counts(stacked: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per review, order and vocabulary term: its number of occurrences; other terms dropped."""
    terms = F.broadcast(vocab.select("n", "term", "term_index"))
    grams = stacked.select("review_id", "n", F.explode("grams").alias("term"))
    return grams.join(terms, ["n", "term"], "inner").groupBy("review_id", "n", "term_index").agg(
        F.count(F.lit(1)).alias("count")
    )


def inverse_document_frequency(counts: DataFrame, vocab: DataFrame, documents: int, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """ln((N + 1) / (df + 1)) per vocabulary term, 0 when df < min_doc_freq."""
    doc_freq = counts.groupBy("n", "term_index").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.when(
        F.col("doc_freq") >= min_doc_freq, F.log((F.lit(documents) + 1.0) / (F.col("doc_freq") + 1.0))
    ).otherwise(F.lit(0.0))
    return (
        vocab.select("n", "term_index")
        .join(doc_freq, ["n", "term_index"], "left")
        .select("n", "term_index", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))
        .withColumn("idf", idf.cast("double"))
    )


def feature_offsets(vocab: DataFrame) -> dict[int, int]:
    """Index of each order's first feature: vocabulary sizes of all lower orders (a handful of numbers)."""
    sizes = {r["n"]: r["size"] for r in vocab.groupBy("n").agg(F.count(F.lit(1)).alias("size")).collect()}
    offsets, total = {}, 0
    for n in sorted(sizes):
        offsets[n] = total
        total += sizes[n]
    return offsets


def tfidf_features(counts: DataFrame, idf: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Sparse TF-IDF entries (review_id, feature, value); zero-weight terms give no row."""
    offset = F.lit(0)
    for n, off in offsets.items():
        offset = F.when(F.col("n") == n, F.lit(off)).otherwise(offset)
    weights = F.broadcast(idf.where(F.col("idf") != 0).select("n", "term_index", "idf"))
    return counts.join(weights, ["n", "term_index"], "inner").select(
        "review_id",
        (F.col("term_index") + offset).cast("int").alias("feature"),
        (F.col("count") * F.col("idf")).cast("double").alias("value"),
    )


def label_index(prepared: DataFrame) -> DataFrame:
    """Class numbering by frequency, most frequent first, ties by the value's text."""
    counts = prepared.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("target").cast("string").asc())
    return counts.select("target", "rows", (F.row_number().over(w) - 1).cast("double").alias("label"))


APPROX_ERROR = 0.0001
#: Buckets for each one that can hold more than the allowed error: the more, the fewer rare terms share one with a frequent term.
BUCKETS_PER_HEAVY = 16


def approx_vocabulary(stacked: DataFrame, size: int = VOCABULARY_SIZE, error: float = APPROX_ERROR, orders=NGRAM_ORDERS) -> DataFrame:
    """The most frequent terms per order, without counting every distinct term.

    Terms are first counted by hashed buckets, whose number depends on ``error`` alone. Only terms in buckets with more than error x T
    occurrences (T: grams of that order), of which there are at most 1 / error, and in the ``size`` fullest buckets are then counted, exactly. So a term
    that is missed occurs at most error x T times, and the counts of those returned are true.
    """
    totals = _bucket_totals(stacked, orders, int(BUCKETS_PER_HEAVY / error))
    wanted = {n: (t > 0) & ((t > error * t.sum()) | (t >= _fullest(t, size))) for n, t in totals.items()}
    return top_terms(_occurrences_within(stacked, wanted), size, orders).select("n", "term", F.col("occurrences").alias("estimated_count"))
