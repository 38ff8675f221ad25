"""Queries of review preparation and the text features behind the sentiment model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sitescope.operators import reviews as rv
from sitescope.operators import vocabulary as voc
from sitescope.session import cut_lineage
from sitescope.sources.tables import read_table


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "reviews")


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews, each once (the quarantine side is written by the ingest job)."""
    valid, _ = rv.review_ingest(_reviews(spark, data_dir))
    return valid


REVIEW_INGEST_SQL = """
SELECT DISTINCT * FROM reviews
WHERE text IS NOT NULL AND regexp_matches(text, '[^ \\t\\n\\r\\x0b\\x0c]') AND stars IN (1, 2, 3, 4, 5)
"""


def rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: stars and the binary target."""
    return rv.rating_labels(_reviews(spark, data_dir))


RATING_LABEL_SQL = """
SELECT DISTINCT review_id, stars, CAST(CASE WHEN stars >= 4 THEN 1 WHEN stars < 4 THEN 0 END AS INTEGER) AS target
FROM reviews
"""


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: text with punctuation, digits and line breaks replaced by spaces."""
    return rv.clean_review_text(_reviews(spark, data_dir))


# Every ASCII punctuation mark, digit, CR, tab and LF.
CLEAN_SQL_EXPR = "regexp_replace(text, '[!-/:-@\\[-`{-~0-9\\r\\t\\n]', ' ', 'g')"

CLEAN_REVIEW_TEXT_SQL = f"SELECT DISTINCT review_id, {CLEAN_SQL_EXPR} AS clean_text FROM reviews WHERE text IS NOT NULL"


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text and binary target of every usable review."""
    return rv.prepare_reviews(_reviews(spark, data_dir))


PREPARE_REVIEWS_SQL = f"""
SELECT DISTINCT review_id, {CLEAN_SQL_EXPR} AS text, CAST(CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL
"""


def split_reviews(spark: SparkSession, data_dir: str, seed: int = rv.DEFAULT_SEED) -> DataFrame:
    """The reproducible train/test holdout of the prepared reviews."""
    return rv.split_reviews(rv.prepare_reviews(_reviews(spark, data_dir)), seed)


SPLIT_REVIEWS_SQL = """
SELECT DISTINCT review_id, CASE WHEN substr(md5('42:' || review_id), 1, 8) < '80000000' THEN 'train' ELSE 'test' END AS split
FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL
"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words of each prepared review, empty words kept."""
    return rv.tokenize(rv.prepare_reviews(_reviews(spark, data_dir))).select("review_id", "words")


def review_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word 1-, 2- and 3-grams of each prepared review."""
    return rv.review_ngrams(rv.prepare_reviews(_reviews(spark, data_dir)))


def _stacked(spark, data_dir):
    return rv.review_ngrams(rv.prepare_reviews(rv.dealt_reviews(_reviews(spark, data_dir))))


def _from_words(spark: SparkSession, data_dir: str, build) -> DataFrame:
    """What ``build`` makes of the words of all prepared reviews, which it may read several times before it returns."""
    prepared = rv.prepare_reviews(_reviews(spark, data_dir)).select("review_id", "text").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build(rv.review_words(prepared))
    finally:
        prepared.unpersist()


def ngram_vocabulary(spark: SparkSession, data_dir: str, size: int = voc.VOCABULARY_SIZE) -> DataFrame:
    """The most frequent terms of each order over all prepared reviews."""
    return _from_words(spark, data_dir, lambda words: voc.vocabulary(words, size))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review, order and vocabulary term, its count."""
    return voc.term_counts(_stacked(spark, data_dir), ngram_vocabulary(spark, data_dir))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every vocabulary term over all prepared reviews."""
    stacked = _stacked(spark, data_dir)
    vocab = ngram_vocabulary(spark, data_dir)
    documents = rv.count_prepared(_reviews(spark, data_dir))
    return voc.inverse_document_frequency(voc.term_counts(stacked, vocab), vocab, documents)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse TF-IDF entries of every prepared review, orders concatenated."""
    stacked = _stacked(spark, data_dir)
    vocab = ngram_vocabulary(spark, data_dir)
    # The counts feed both the document frequencies and the features: written once, read twice.
    counts = cut_lineage(voc.term_counts(stacked, vocab))
    idf = voc.inverse_document_frequency(counts, vocab, rv.count_prepared(_reviews(spark, data_dir)))
    return voc.tfidf_features(counts, idf, voc.feature_offsets(vocab))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class numbering by frequency, as a frequency-ordered indexer assigns it."""
    return voc.label_index(rv.prepare_reviews(_reviews(spark, data_dir)))


LABEL_INDEX_SQL = """
WITH p AS (SELECT DISTINCT review_id, CAST(CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS INTEGER) AS target
           FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL),
c AS (SELECT target, count(*) AS rows FROM p GROUP BY target)
SELECT target, rows, CAST(row_number() OVER (ORDER BY rows DESC, CAST(target AS VARCHAR)) - 1 AS DOUBLE) AS label FROM c
"""


def unknown_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of businesses missing from the listing, per business id."""
    return rv.unknown_business_reviews(_reviews(spark, data_dir), read_table(spark, data_dir, "businesses"))


UNKNOWN_BUSINESS_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, date FROM reviews)
SELECT business_id, count(*) AS reviews, min(date) AS first_date, max(date) AS last_date
FROM r WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id
"""


def approx_ngram_vocabulary(spark: SparkSession, data_dir: str, size: int = voc.VOCABULARY_SIZE,
                            error: float = voc.APPROX_ERROR) -> DataFrame:
    """An approximate vocabulary within a stated count error, for very large review sets."""
    return _from_words(spark, data_dir, lambda words: voc.approx_vocabulary(words, size, error))


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows unusable for training or scoring, once each: blank text or stars outside 1 to 5."""
    _, invalid = rv.review_ingest(_reviews(spark, data_dir))
    return invalid


REVIEW_QUARANTINE_SQL = """
SELECT DISTINCT * FROM reviews
WHERE NOT coalesce(text IS NOT NULL AND regexp_matches(text, '[^ \\t\\n\\r\\x0b\\x0c]') AND stars IN (1, 2, 3, 4, 5), false)
"""
