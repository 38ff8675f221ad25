"""Review preparation: validation, cleaning, labels, the holdout split and tokens.

The review export repeats about 1% of rows as identical copies; every query reduces to
one row per ``review_id`` first, after pruning to the columns it needs, so the
de-duplication shuffle carries as little as possible.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.text import clean_text, is_blank, rating_label

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
DEFAULT_SEED = 42
NGRAM_ORDERS = (1, 2, 3)
#: Reviews whose n-grams one task counts.
REVIEWS_PER_TASK = 20_000


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per review_id, keeping only ``columns``.

    Rows sharing a review_id are identical copies, so a hash-based ``distinct`` over the
    pruned columns gives one row per review without a sort.
    """
    cols = ["review_id", *[c for c in columns if c != "review_id"]]
    return reviews.select(*cols).distinct()


def dealt_reviews(reviews: DataFrame) -> DataFrame:
    """``reviews`` in as many parts as their number asks for, each review in one of them.

    Tasks that count n-grams keep a table of them, many times larger than the texts, so their memory must not grow with the
    reviews. Counts for each review need no further shuffle.
    """
    parts = -(-reviews.count() // REVIEWS_PER_TASK)
    return reviews.repartition(max(parts, reviews.sparkSession.sparkContext.defaultParallelism), "review_id")


def review_validity(reviews: DataFrame) -> DataFrame:
    """Add ``valid``: text with a non-blank character and stars exactly 1 to 5."""
    return reviews.withColumn(
        "valid", ~is_blank(F.col("text")) & F.coalesce(F.col("stars").isin(VALID_STARS), F.lit(False))
    )


def review_ingest(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into (valid reviews once each, invalid rows once each for the quarantine)."""
    flagged = review_validity(reviews)
    columns = reviews.columns
    valid = flagged.where("valid").select(*columns).distinct()
    invalid = flagged.where(~F.col("valid")).select(*columns).distinct()
    return valid, invalid


def merge_reviews(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored reviews with what the incoming ones say: one row per review_id.

    ``incoming`` has each valid review of the topic once. It sets business, text, stars and date; who wrote a review
    and its votes are only known from the stored row.
    """
    new = incoming.select("review_id", F.struct("business_id", F.col("star").cast("double").alias("stars"), "text", F.coalesce("event_time", "first_seen").alias("date")).alias("new"))
    both = stored.join(new, "review_id", "full_outer")
    newer = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ("business_id", "stars", "text", "date")]
    return both.select("review_id", "user_id", newer[0], newer[1], "useful", "funny", "cool", newer[2], newer[3])


def rating_labels(reviews: DataFrame) -> DataFrame:
    """Per review: stars as given and the binary target."""
    return distinct_reviews(reviews, "stars").select("review_id", "stars", rating_label("stars").alias("target"))


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Per review with text: punctuation, digits, CR, tab and LF replaced by spaces."""
    return distinct_reviews(reviews, "text").where(F.col("text").isNotNull()).select(
        "review_id", clean_text("text").alias("clean_text")
    )


def labelled_reviews(reviews: DataFrame, *extra: str) -> DataFrame:
    """Reviews usable by the model: one per review_id with text and stars; raw text and target."""
    return (
        distinct_reviews(reviews, "text", "stars", *extra)
        .where(F.col("text").isNotNull() & F.col("stars").isNotNull())
        .select("review_id", *extra, "text", rating_label("stars").alias("target"))
    )


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """The model's input: cleaned text and binary target for every usable review."""
    return labelled_reviews(reviews).select("review_id", clean_text("text").alias("text"), "target")


def count_prepared(reviews: DataFrame) -> int:
    """Number of rows of ``prepare_reviews``, without moving any text."""
    return reviews.where(F.col("text").isNotNull() & F.col("stars").isNotNull()).select("review_id").distinct().count()


def split_side(review_id, seed: int = DEFAULT_SEED):
    """'train' or 'test' from the md5 of ``<seed>:<review_id>``: stable under any partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), review_id))
    return F.when(F.substring(digest, 1, 8) < F.lit("80000000"), F.lit("train")).otherwise(F.lit("test"))


def is_validation(review_id, seed: int = DEFAULT_SEED):
    """Whether a review of the train half is kept for validation: about 20%, from an md5 of its own."""
    digest = F.md5(F.concat(F.lit(f"{seed}:validation:"), review_id))
    return F.substring(digest, 1, 8) >= F.lit("cccccccd")


def split_reviews(prepared: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return prepared.select("review_id", split_side(F.col("review_id"), seed).alias("split"))


def tokenize(df: DataFrame, input_col: str = "text", output_col: str = "words") -> DataFrame:
    """Lower-case and split at each single whitespace character, keeping inner empty words."""
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def with_ngrams(df: DataFrame, words: str = "words", orders=NGRAM_ORDERS) -> DataFrame:
    """Add ``grams_<n>`` for each order: runs of n words joined by one space."""
    for n in orders:
        df = NGram(n=n, inputCol=words, outputCol=f"grams_{n}").transform(df)
    return df


def stack_ngrams(df: DataFrame, orders=NGRAM_ORDERS, *keep: str) -> DataFrame:
    """One row per review and order: (review_id, n, grams)."""
    entries = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"grams_{n}").alias("grams")) for n in orders])
    return df.select("review_id", *keep, F.inline(entries))


def review_ngrams(prepared: DataFrame, orders=NGRAM_ORDERS) -> DataFrame:
    return stack_ngrams(with_ngrams(tokenize(prepared), orders=orders), orders)


def review_words(prepared: DataFrame) -> DataFrame:
    """The words of each review, as the n-grams of order 1 in ``review_ngrams``."""
    return tokenize(prepared).select("review_id", F.lit(1).alias("n"), F.col("words").alias("grams"))


def unknown_business_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews of business ids missing from the listing, counted per business id."""
    known = businesses.select("business_id")
    counted = distinct_reviews(reviews, "business_id", "date").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return counted.join(known, "business_id", "left_anti")
